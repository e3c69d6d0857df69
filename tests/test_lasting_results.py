"""Results that one odd row or a second look must not spoil."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators.extraction import invoice_fields
from quire.operators.layout import with_page_size
from quire.operators.redaction import any_preset_match
from quire.functions.patterns import PRESETS
from quire.plans.redaction import entity_marks, redacted_corpus

from tests.conftest import pages_frame


def test_redaction_leaves_no_match_behind_a_match(spark):
    # Made up for the test: addresses that run into digits and a date.
    pages = pages_frame(spark, {1: ["write bob@site.com12345 now", "bob@site.com2026-01-02"], 2: ["plain words"]})
    out = redacted_corpus(pages).select("text", "covered", any_preset_match(F.col("text"), list(PRESETS)).alias("left"))
    rows = out.orderBy("text").collect()
    assert not any(row["left"] for row in rows)
    assert sorted(row["covered"] for row in rows) == [0, 17, 22]


def test_good_delivery_survives_a_rejected_one(spark):
    pages = pages_frame(spark, {1: ["Ann Lee called"]})
    schema = "detection_id long, file_id long, page_index int, start_offset int, end_offset int, label string, score double"
    found = spark.createDataFrame([(1, 1, 0, 0, 7, "PERSON", 0.1), (2, 1, 0, 0, 7, "PERSON", 0.95), (3, 1, 0, 0, 7, "person ", 0.99)], schema)
    out = entity_marks(found, pages, labels=["PERSON"], threshold=0.6)
    assert [tuple(row)[2:] for row in out["marks"].collect()] == [(0, 7, "PERSON")]
    assert {row["reason"] for row in out["rejects"].collect()} == {"score", "duplicate"}


def test_huge_total_becomes_null(spark):
    maps = spark.createDataFrame([(1, {"Invoice Number": "A", "Total Due": "9" * 20})], "file_id long, fields map<string,string>")
    assert invoice_fields(maps).first()["total_due"] is None


def test_named_page_size_outlives_wide_margins(spark):
    layout = '{"size": "A4", "margin": {"left": 700}}'
    parts = spark.createDataFrame([(1, layout), (2, None), (3, "{")], "part long, layout string")
    sizes = {row["part"]: round(row["page_width"]) for row in with_page_size(parts).collect()}
    assert sizes == {1: 595, 2: 612, 3: 612}
