"""Words, pairs, tables, maps, chunks and renderings of made-up pages."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from quire.operators import extraction as ext
from tests.conftest import pages_frame

# Made up for the test: an invoice-like page.
INVOICE = "Invoice Number: INV-000123\nCustomer:  Ada Byron \nVisit https://x.test\nA very long key with many words: no\nTotal Due: 1,234.50"
TABLE = "intro\n| a | b |\n|---|:-:|\n| 1 | \"q\" | extra |\n\n|x|\n| |"


def test_words_match_python(spark):
    text = "  héllo wörld\n\tsecond  line\n"
    out = ext.structured_text(pages_frame(spark, {1: [text]}), ["file_id", "page_index"]).collect()
    expected = [(m.start(), m.end(), m.group()) for m in re.finditer(r"\S+", text)]
    assert [(r["start"], r["end"], r["text"]) for r in sorted(out, key=lambda r: r["start"])] == expected
    first = [r for r in out if r["text"] == "héllo"][0]
    assert (first["x"], first["y"], first["width"], first["height"]) == (12.0, 0.0, 30.0, 12.0)
    assert all(r["confidence"] is None for r in out)


def test_key_values_rules(spark):
    out = ext.key_values(pages_frame(spark, {1: [INVOICE]}), ["file_id", "page_index"]).collect()
    assert [(r["line"], r["key"], r["value"]) for r in out] == [
        (0, "Invoice Number", "INV-000123"),
        (1, "Customer", "Ada Byron"),
        (4, "Total Due", "1,234.50"),
    ]


def test_map_last_repeat_wins_and_invoice_types(spark):
    pages = pages_frame(spark, {1: ["Currency: EUR\nTotal Due: 5", INVOICE + "\nInvoice Date: 2026-02-30x"]})
    pairs = ext.key_values(pages, ["file_id", "page_index"])
    maps = ext.key_value_map(pairs)
    row = maps.first()
    assert row["fields"]["Total Due"] == "1,234.50" and row["invoice_number"] == "INV-000123"
    inv = ext.invoice_fields(maps).first()
    assert str(inv["total_due"]) == "1234.50" and inv["currency"] == "EUR" and inv["invoice_date"] is None


def test_pipe_tables(spark):
    out = ext.table_cells(pages_frame(spark, {1: [TABLE]}), ["file_id", "page_index"]).collect()
    cells = sorted((r["table_index"], r["row"], r["col"], r["text"]) for r in out)
    assert cells == [(0, 0, 0, "a"), (0, 0, 1, "b"), (0, 1, 0, "1"), (0, 1, 1, '"q"'), (0, 1, 2, "extra"), (1, 0, 0, "x")]
    csv = ext.export_tables(pages_frame(spark, {1: [TABLE]}), ["file_id", "page_index"]).orderBy("table_index").collect()
    assert csv[0]["csv"] == '"a","b",""\n"1","""q""","extra"' and (csv[0]["rows"], csv[0]["cols"]) == (2, 3)


def test_heading_chunks(spark):
    md = "intro\n# A\ntext a\n## B\ntext b\n### C\n## D\n# E"
    docs = spark.createDataFrame([(1, md)], "file_id long, text string")
    rows = ext.chunk_markdown(docs, ["file_id"]).orderBy("chunk_index").collect()
    assert [(r["level"], r["heading"], r["path"]) for r in rows] == [
        (0, "", ""),
        (1, "A", "A"),
        (2, "B", "A > B"),
        (3, "C", "A > B > C"),
        (2, "D", "A > D"),
        (1, "E", "E"),
    ]
    assert rows[2]["text"] == "## B\ntext b" and rows[0]["chars"] == 5


def test_ocr_lines_and_run_preference(spark):
    rows = [
        (1, 0, "world", 60.0, 101.0, "run-a"),
        (1, 0, "hello", 10.0, 100.0, "run-a"),
        (1, 0, "next", 10.0, 130.0, "run-a"),
        (1, 1, "old", 10.0, 10.0, "run-a"),
        (1, 1, "new", 10.0, 10.0, "run-b"),
        (1, 1, " ", 20.0, 10.0, "run-b"),
    ]
    words = spark.createDataFrame(
        [(f, p, w, x, y, 20.0, 10.0, 0.5, "eng", run) for f, p, w, x, y, run in rows],
        "file_id long, page_index int, word string, x double, y double, width double, height double, confidence double, lang string, engine_run string",
    )
    got = {r["page_index"]: (r["text"], r["words"]) for r in ext.ocr_page_text(words).collect()}
    assert got == {0: ("hello world\nnext", 3), 1: ("new", 1)}
