"""Assembly of documents from parts, ordered actions, rendering and routing."""

from __future__ import annotations

import json
from quire.operators import assembly as asm
from tests.conftest import pages_frame

PARTS = "out_doc_id long, part_index int, kind string, src_file_id long, layer string, page_start int, page_end int, blank_count int, layout string"
ACTIONS = "out_doc_id long, part_index int, action_index int, action string, output string"


def corpus(spark):
    return pages_frame(spark, {10: [f"a{i}" for i in range(6)], 20: [f"b{i}" for i in range(9)]}).drop("page_count").join(
        pages_frame(spark, {10: [""] * 6, 20: [""] * 9}).select("file_id", "page_index", "page_count"), ["file_id", "page_index"]
    )


def parts(spark, rows):
    return spark.createDataFrame(rows, PARTS)


def test_workflow_of_three_parts(spark):
    p = parts(
        spark,
        [
            (1, 0, "file", 10, None, 0, 5, None, None),
            (1, 1, "file", 20, None, 2, 8, None, None),
            (1, 2, "new_page", None, None, None, None, None, '{"orientation": "landscape", "size": "A4"}'),
            (1, 2, "new_page", None, None, None, None, None, '{"orientation": "landscape", "size": "A4"}'),
        ],
    )
    out = asm.assemble(p, corpus(spark))["pages"].orderBy("page_index").collect()
    assert [r["text"] for r in out] == [f"a{i}" for i in range(6)] + [f"b{i}" for i in range(2, 9)] + [""]
    assert [r["page_index"] for r in out] == list(range(14)) and {r["page_count"] for r in out} == {14}
    assert (out[-1]["width"], out[-1]["height"]) == (842.0, 595.0)


def test_failed_part_fails_whole_document(spark):
    p = parts(
        spark,
        [
            (2, 0, "file", 10, None, None, None, None, None),
            (2, 1, "file", 99, None, None, None, None, None),
            (3, 0, "file", 10, None, 4, 9, None, None),
            (4, 0, "new_page", None, None, None, None, 0, None),
        ],
    )
    out = {r["out_doc_id"]: r for r in asm.assemble(p, corpus(spark))["pages"].collect()}
    assert out[2]["error"] == "part 1: unknown_file" and out[2]["page_index"] is None
    assert out[3]["error"] == "part 0: range" and out[4]["error"] == "part 0: blank_count"


def test_merge_needs_two_documents(spark):
    p = parts(spark, [(5, 0, "file", 10, None, None, None, None, None), (5, 1, "file", 10, None, None, None, None, None), (6, 0, "file", 20, None, None, None, None, None)])
    out = asm.merge_documents(p, corpus(spark)).collect()
    merged = sorted((r["page_index"], r["part_index"], r["src_page_index"]) for r in out if r["out_doc_id"] == 5)
    assert merged == [(i, i // 6, i % 6) for i in range(12)]
    assert [r["error"] for r in out if r["out_doc_id"] == 6] == ["merge needs at least two documents"]


def test_layout_boxes(spark):
    from quire.operators.layout import set_page_layout

    p = parts(
        spark,
        [
            (1, 0, "file", 10, None, None, None, None, '{"orientation": "landscape", "size": "Letter", "margin": {"left": 10, "top": 20}}'),
            (1, 1, "file", 10, None, None, None, None, '{"size": {"width": 100, "height": 50}, "margin": {"left": 60, "right": 40}}'),
            (1, 2, "file", 10, None, None, None, None, '{"size": "B5"}'),
        ],
    )
    got = {r["part_index"]: r for r in set_page_layout(p).collect()}
    assert (got[0]["width"], got[0]["height"], got[0]["content_width"], got[0]["content_height"]) == (792.0, 612.0, 782.0, 592.0)
    assert got[1]["valid"] is False and got[1]["content_x"] is None
    assert got[2]["valid"] is False and got[2]["width"] is None


def test_resubmitted_part_index_keeps_the_latest(spark):
    schema = PARTS + ", submitted_at timestamp"
    import datetime as dt

    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    p = spark.createDataFrame(
        [
            (1, 0, "file", 10, None, 0, 1, None, None, early),
            (1, 1, "file", 20, None, 0, 0, None, None, early),
            (1, 1, "file", 10, None, 3, 3, None, None, late),
            (1, 1, "file", 10, None, 3, 3, None, None, late),
        ],
        schema,
    )
    kept = asm.distinct_parts(p).orderBy("part_index").collect()
    assert [(r["part_index"], r["src_file_id"], r["page_start"]) for r in kept] == [(0, 10, 0), (1, 10, 3)]
    out = asm.assemble(p, corpus(spark))["pages"].orderBy("page_index").collect()
    assert [r["text"] for r in out] == ["a0", "a1", "a3"]
    assert [(r["part_index"], r["src_file_id"]) for r in asm.replaced_parts(p).collect()] == [(1, 20)]


def shuffles_after_parts_meet_pages(df):
    """Exchanges in the plan above the join that gives every part its rows of the source file."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line and "_run" in line)
    return [line for line in lines[:join] if "Exchange" in line]


def test_parts_reach_over_many_runs_of_pages(spark):
    last = 2 * asm.RUN_PAGES
    pages = pages_frame(spark, {10: [str(i) for i in range(last + 5)]})
    rows = [(1, 0, "file", 10, None, 3, last + 1, None, None), (1, 1, "file", 10, None, last, last, None, None)]
    out = asm.assemble(parts(spark, rows), pages)["pages"].orderBy("page_index").collect()
    assert [int(r["text"]) for r in out] == [*range(3, last + 2), last]
