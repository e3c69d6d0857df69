"""Blacked-out words of scanned pages. All personal data is made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators.extraction import chosen_words, ocr_page_text
from quire.operators.redaction import any_preset_match
from quire.operators.scans import BOX, blacked_words, blanked_word
from quire.functions.patterns import PRESETS
from quire.plans.scans import searchable_corpus
from quire.plans.corpus import ingest_source_files

FIELDS = "file_id long, page_index int, word string, x double, y double, width double, height double, confidence double, engine_run string"


def page(file_id: int, lines: list[list[str]], run: str = "run-b") -> list[tuple]:
    return [(file_id, 0, word, 40.0 * i, 14.0 * k + 2, 30.0, 11.0, 0.9, run) for k, line in enumerate(lines) for i, word in enumerate(line)]


def test_every_word_across_a_match_goes(spark):
    words = page(1, [["call", "(555)", "010-9999", "now"], ["the", "Ven", "Dor", "list"], ["to", "a.b@example.test,", "or"]])
    words += page(2, [["nothing", "here"], ["ven", "dors"]]) + page(1, [["a.b@example.test"]], "run-a") + page(3, [["plain", " "]])
    words += page(4, [["same", "a@example.test"], ["ven"], ["dor"]]) + page(4, [["", "a@example.test"]])
    found = blacked_words(spark.createDataFrame(words, FIELDS).repartition(3), literals=["ven dor"])
    black = sorted((r["file_id"], r["word"]) for r in found.where("black").collect())
    assert black == [
        (1, "(555)"), (1, "010-9999"), (1, "Dor"), (1, "Ven"), (1, "a.b@example.test,"),
        (2, "dors"), (2, "ven"), (4, "a@example.test"), (4, "a@example.test"),
    ]


def test_lines_are_not_shuffled_with_the_boxes(spark):
    # The same word twice at one place: the less certain one comes first, then the higher one.
    words = [
        (1, 0, "555-010-9999", 5.0, 3.0, 30.0, 11.0, 0.9, "run-b"), (1, 0, "555-010-9999", 5.0, 4.0, 31.0, 11.0, 0.8, "run-b"),
        (1, 0, "555-010-9999", 5.0, 2.0, 32.0, 11.0, 0.9, "run-b"), (1, 0, "none", None, None, None, None, None, "run-b"),
        (1, 0, "early", 1.0, -3.0, None, 11.0, None, "run-b"), (1, 0, "other", 1.0, 1.0, 1.0, 1.0, 1.0, None), (None, None, "alone", 1.0, 1.0, 1.0, 1.0, 1.0, None),
    ]
    chosen = chosen_words(spark.createDataFrame(words, FIELDS).repartition(3), BOX)
    placed = {r["file_id"]: [(w["line"], w["word"], w["y"], w["width"]) for w in r["_c"]] for r in chosen.collect()}
    number = "555-010-9999"
    assert placed == {1: [(None, "none", None, None), (-1, "early", -3.0, None), (0, number, 4.0, 31.0), (0, number, 2.0, 32.0), (0, number, 3.0, 30.0)], None: [(0, "alone", 1.0, 1.0)]}
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert "FLOOR" not in plan[plan.index("Aggregate ["):]


def test_nothing_is_found_after_blanking(spark, small):
    words = spark.read.parquet(f"{small}/ocr_words.parquet")
    found = blacked_words(words, literals=["ven dor"])
    blanked = found.select(
        "file_id", "page_index", blanked_word(F.col("word"), F.col("black")).alias("word"), "x", "y", "width", "height",
        F.lit(1.0).alias("confidence"), F.lit("run-b").alias("engine_run"),
    )
    texts = ocr_page_text(blanked)
    assert found.where("black").count() > 0
    assert texts.where(any_preset_match(F.col("text"), PRESETS) | F.col("text").rlike("(?iu)ven dor")).count() == 0
    sizes = ocr_page_text(words).select("file_id", "page_index", F.length("text").alias("size"))
    assert texts.select("file_id", "page_index", F.length("text").alias("size")).exceptAll(sizes).count() == 0


def test_every_file_has_text_or_says_so(spark, small):
    pages = searchable_corpus(spark, small).cache()
    files = spark.read.parquet(f"{small}/source_files.parquet")
    assert pages.select("file_id").distinct().count() == files.count()
    assert pages.groupBy("file_id", "page_index").count().where("count > 1").count() == 0
    own = ingest_source_files(spark, small).where("error is null").select("file_id", "page_index", "text")
    assert own.exceptAll(pages.where("origin = 'file'").select("file_id", "page_index", "text")).count() == 0
    scanned = ocr_page_text(spark.read.parquet(f"{small}/ocr_words.parquet")).select("file_id", "page_index", "text")
    assert pages.where("origin = 'ocr'").select("file_id", "page_index", "text").exceptAll(scanned).count() == 0
    assert pages.where("origin = 'none' and (page_index is not null or text is not null)").count() == 0
    pages.unpersist()
