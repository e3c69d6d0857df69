"""Marks, merging and blanking; preset offsets against Python's regex engine."""

from __future__ import annotations

import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from quire.functions.patterns import PRESETS
from quire.operators import redaction as red
from tests.conftest import pages_frame

# Made up for the test: contact details, card and network numbers that are not real.
SAMPLE = (
    "Mail jane.doe@example.test or Zoë@example.test, card 4111 1111 1111 1111.\n"
    "Host 192.168.10.20 and é192.168.1.1 near miss 999.1.1.1; call (555) 123-4567.\n"
    "SSN 123-45-6789 on 2026-01-31 at 10:30 PM, VIN 1HGCM82633A004352, zip 90210-1234.\n"
    "MAC 00:1A:2B:3C:4D:5E, ipv6 2001:db8:0:0:0:0:2:1, +44 20 7946 0958, www.example.test/a."
)


def spans(df):
    return [(r["start"], r["end"]) for r in df.collect()]


def test_presets_match_python_offsets(spark):
    df = pages_frame(spark, {1: [SAMPLE]}).withColumn("marks", red.preset_marks(red.F.col("text")))
    got = {(r["label"], r["start"], r["end"]) for r in red.explode_marks(df, ["file_id"]).collect()}
    expected = {(name, m.start(), m.end()) for name, p in PRESETS.items() for m in regex.finditer(p, SAMPLE)}
    assert got == expected and len(expected) > 10


def test_literal_ignores_case_across_scripts(spark):
    df = pages_frame(spark, {1: ["ÉCOLE école Ecole a.b aXb"]})
    marks = df.select(red.text_marks(df.text, "école").alias("m")).first()["m"]
    assert [(m["start"], m["end"]) for m in marks] == [(0, 5), (6, 11)]
    dots = df.select(red.text_marks(df.text, "a.b", case_sensitive=True).alias("m")).first()["m"]
    assert [(m["start"], m["end"]) for m in dots] == [(18, 21)]


def test_empty_searches_are_rejected():
    with pytest.raises(ValueError):
        red.text_marks(None, "")
    with pytest.raises(ValueError):
        red.check_pattern("x*")


def test_window_of_matches(spark):
    df = pages_frame(spark, {1: ["a1 a2 a3 a4"]})
    marks = df.select(red.regex_marks(df.text, r"a\d", start=1, limit=2).alias("m")).first()["m"]
    assert [(m["start"], m["end"]) for m in marks] == [(3, 5), (6, 8)]


def test_merge_and_blank(spark):
    rows = [(1, 0, 1, "abcdef\nghij", [(0, 2), (1, 4), (4, 5), (6, 8)])]
    df = spark.createDataFrame(rows, "file_id long, page_index int, page_count int, text string, marks array<struct<start:int,end:int>>")
    out = red.apply_marks(df).first()
    assert out["text"] == "█████f\n█hij"
    assert out["spans"] == 2 and out["covered"] == 6
    again = red.apply_marks(
        spark.createDataFrame([(1, 0, 1, out["text"], [(0, 2)])], df.schema)
    ).first()
    assert again["text"] == out["text"]


def test_no_preset_survives(spark):
    from quire.plans.redaction import redacted_corpus

    done = redacted_corpus(pages_frame(spark, {1: [SAMPLE, "nothing here"]})).collect()
    for r in done:
        assert not any(regex.search(p, r["text"]) for p in PRESETS.values())
        assert len(r["text"]) == len(SAMPLE if r["page_index"] == 0 else "nothing here")
    assert "\n" in done[0]["text"]


def test_one_sided_boundaries_match_the_two_sided_form(spark, small):
    from quire.functions.patterns import PRESETS, UNICODE_BOUNDARY, preset_pattern
    from quire.plans.redaction import text_pages

    # Made up for the test: matches and near misses next to accents, CJK, underscores and digits.
    samples = [
        "é123-45-6789 x 123-45-6789 _123-45-6789 123-45-6789é 漢123-45-6789",
        "call (555) 123-4567 or 555.123.4567x or é555-123-4567",
        "cards 4111 1111 1111 1111 4111-1111-1111-11112 ü4111111111111111",
        "ip 10.0.0.1 é10.0.0.1 10.0.0.1_ fe80::1 2001:db8::ff00:42:8329",
        "at 12:30pm or 23:59 é12:30 on 2026-01-31 or 1/2/26 zip 12345-6789",
        "VIN 1HGCM82633A004352 MAC 00:1A:2b:3C:4d:5E www.example.test/a?b=c.",
    ]
    rows = [(t,) for t in samples]
    pages = text_pages(spark, small).select("text")
    texts = spark.createDataFrame(rows, "text string").unionByName(pages)
    for name, source in PRESETS.items():
        generic = source.replace(r"\b", UNICODE_BOUNDARY)
        got = texts.select(
            F.regexp_extract_all("text", F.lit(preset_pattern(name)), 0).alias("a"),
            F.regexp_extract_all("text", F.lit(generic), 0).alias("b"),
        )
        assert got.filter(F.col("a") != F.col("b")).count() == 0, name


def test_many_matches_take_linear_time(spark):
    """A made-up page with more matches than any real one; characters of one to four bytes."""
    pages = spark.createDataFrame([("aß 12x 漢😀\n" * 20_000, 1)], "text string, id int")
    marked = pages.withColumn("marks", red.match_spans(F.col("text"), r"[0-9]+x 漢?"))
    row = red.apply_marks(marked).select("spans", "covered", F.sha2("text", 256).alias("digest")).first()
    assert tuple(row) == (20_000, 100_000, hashlib.sha256(("aß █████😀\n" * 20_000).encode()).hexdigest())


def test_texts_without_a_needed_string_are_not_searched(spark, monkeypatch):
    """Made-up text: every preset still finds its matches, and only texts that can hold one are searched for it."""
    held = {"email-address": "a@b.example", "url": "www.example.test", "time": "12:30", "ipv6": "a::b", "mac-address": "aa-bb-cc-dd-ee-ff"}
    texts = spark.createDataFrame([(t,) for t in [*held.values(), "plain words", None]], "text string")
    for name, text in held.items():
        assert [r[0] for r in texts.where(red.any_preset_match(red.F.col("text"), [name])).collect()] == [text], name
        marks = texts.select(red.preset_marks(red.F.col("text"), [name]).alias("m"), "text").where("size(m) > 0").collect()
        assert [(r["m"][0]["start"], r["m"][0]["end"]) for r in marks] == [(0, len(text))], name
    # A pattern that matches every text shows which texts are searched at all.
    monkeypatch.setattr(red, "preset_pattern", lambda name: ".")
    found = texts.where("text is not null").select("text", red.any_preset_match(red.F.col("text"), ["email-address"]), red.count_matches(red.F.col("text"), ["email-address"]) > 0)
    assert {tuple(r) for r in found.collect()} == {(t, "@" in t, "@" in t) for t in [*held.values(), "plain words"]}
