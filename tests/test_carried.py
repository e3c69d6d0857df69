"""Annotations that output documents take over, and documents that went stale."""

from __future__ import annotations

from datetime import datetime

from quire.operators.assembly import assemble
from quire.operators.carried import carry_annotations, stale_documents

from pyspark.sql import functions as F

PARTS = "out_doc_id long, part_index int, kind string, src_file_id long, layer string, page_start int, page_end int, blank_count int, layout string, submitted_at timestamp"


def day(n: int) -> datetime:
    return datetime(2026, 3, n)


def test_links_follow_their_pages(spark):
    pages = spark.createDataFrame([(7, i, 4, f"page {i}") for i in range(4)], "file_id long, page_index int, page_count int, text string")
    rows = [(1, 0, "new_page", None, None, None, None, 2, None, day(1)), (1, 1, "file", 7, None, 1, 3, None, None, day(1)), (1, 2, "file", 7, None, 1, 1, None, None, day(1))]
    rows += [(2, 0, "file", 7, None, None, None, None, None, day(1)), (3, 0, "file", 7, None, 9, 9, None, None, day(1)), rows[1]]
    built = assemble(spark.createDataFrame(rows, PARTS), pages)
    chain = '{"type": "named", "subAction": {"type": "goTo", "pageIndex": 3, "subAction": {"type": "goTo", "pageIndex": 0}}}'
    notes = [(7, "a", "doc/link", 1, chain), (7, "b", "doc/note", 1, None), (7, "c", "doc/link", 0, '{"type": "uri", "uri": "x"}'), (7, "d", "doc/note", 9, None)]
    found = carry_annotations(built["pages"], built["parts"], spark.createDataFrame(notes, "file_id long, annotation_id string, kind string, page_index int, action string"))
    rows = {(r["out_doc_id"], r["page_index"], r["annotation_id"], r["target_page"], r["lost"]) for r in found.collect()}
    assert rows == {
        (1, 2, "a", 4, False), (1, 2, "b", None, False), (1, 5, "a", None, True), (1, 5, "b", None, False),
        (2, 1, "a", 3, False), (2, 1, "b", None, False), (2, 0, "c", None, False),
    }
    assert found.count() == len(rows)


def test_only_real_changes_make_documents_stale(spark):
    part = lambda doc, file, layer, at: (doc, 0, "file", file, layer, None, None, None, None, day(at))
    parts = [part(1, 7, None, 5), part(2, 7, " Review", 5), part(3, 8, None, 5), part(4, 7, None, 9), part(5, 99, None, 5), part(3, 8, None, 5), part(6, 8, None, 6)]
    files = spark.createDataFrame([(7, day(1)), (8, day(6))], "file_id long, uploaded_at timestamp")
    same = ("instant_json", "{}")
    imports = [(1, 7, *same, day(4)), (2, 7, *same, day(6)), (3, 7, *same, day(8)), (4, 99, *same, day(9))]
    layers = spark.createDataFrame([(7, "review ", day(7)), (7, "final", day(9))], "file_id long, layer string, saved_at timestamp")
    found = stale_documents(
        spark.createDataFrame(parts, PARTS), files, spark.createDataFrame(imports, "import_id long, file_id long, format string, payload string, received_at timestamp"), layers
    )
    assert {r["out_doc_id"]: (r["changed_at"], r["changed_files"], r["stale"]) for r in found.collect()} == {
        1: (day(4), 0, False), 2: (day(7), 1, True), 3: (day(6), 1, True), 4: (day(4), 0, False), 6: (day(6), 0, False),
    }
