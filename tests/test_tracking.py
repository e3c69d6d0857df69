"""Page numbers over a corpus, traces of addresses, failures left open, and replies as Markdown."""

from __future__ import annotations

import datetime as dt
import json

from quire.operators import numbering, replies, tracing

DAY = dt.datetime(2026, 1, 1)


def test_pages_are_numbered_by_tenant_upload_and_file(spark):
    files = spark.createDataFrame(
        [(1, "a", DAY), (2, "a", DAY), (3, "a", DAY - dt.timedelta(days=1)), (4, "A", DAY), (5, "a", DAY)], "file_id long, tenant_id string, uploaded_at timestamp"
    )
    pages = spark.createDataFrame([(1, 0), (1, 1), (2, 4), (2, 7), (3, 0), (4, 0)], "file_id long, page_index int")
    rows = sorted(tuple(r) for r in numbering.number_pages(pages, files).collect())
    assert [r[:4] for r in rows] == [("A", 1, 4, 0), ("a", 1, 3, 0), ("a", 2, 1, 0), ("a", 3, 1, 1), ("a", 4, 2, 4), ("a", 5, 2, 7)]
    assert rows[-1][4] == "a-00000005"
    assert numbering.number_pages(pages.limit(0), files).count() == 0


def test_addresses_are_traced_to_documents(spark):
    pages = spark.createDataFrame([(1, 0, "Ann@Example.org, ann@example.org"), (1, 1, "ann@example.org"), (2, 0, None), (2, 1, "")], "file_id long, page_index int, text string")
    notes = spark.createDataFrame([(1, "bundle", "n", "bob@example.org"), (1, "xfdf", "n", "bob@example.org bob@example.org")], "file_id long, source string, annotation_id string, text string")
    used = spark.createDataFrame([(9, 1, 0), (9, 1, 1), (8, 1, 1), (8, 1, 1), (7, 2, 0)], "out_doc_id long, file_id long, page_index int")
    rows = sorted(tuple(r) for r in tracing.trace_addresses(pages, notes, used).collect())
    assert rows == [("ann@example.org", 1, 2, 0, 3, 2), ("bob@example.org", 1, 0, 2, 3, 0)]


def test_page_texts_are_searched_once(spark):
    rows = [(1, 0, "ann@example.org"), (1, 0, "ANN@example.org"), (None, 0, "ann@example.org"), (1, None, "ann@example.org"), (2, 0, None)]
    pages = spark.createDataFrame(rows, "file_id long, page_index int, text string")
    notes = spark.createDataFrame([(1, "xfdf", "n", "")], "file_id long, source string, annotation_id string, text string")
    used = spark.createDataFrame([(9, 1, 0), (None, 1, 0), (8, None, 0), (7, 1, None)], "out_doc_id long, file_id long, page_index int")
    traced = tracing.trace_addresses(pages, notes, used)
    assert {tuple(r) for r in traced.collect()} == {("ann@example.org", 1, 2, 0, 3, 2), ("ann@example.org", None, 1, 0, 1, 0)}
    searches = traced._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(")
    assert searches == 1  # of the annotations


def test_replies_become_markdown(spark):
    def element(kind, page=0, order=None, **fields):
        return {"type": kind, "page": {"pageIndex": page}, "readingOrder": order, **fields}

    cells = [{"row": 0, "column": 0, "text": "a|b", "colSpan": 2}, {"row": 1, "column": 1, "text": "x\ny"}]
    elements = [
        element("paragraph", 1, 0, text="last", role="Text"),
        element("paragraph", 0, None, text="unordered", role="listItem"),
        element("paragraph", 0, 1, text="Heading", role="SECTIONHEADER"),
        element("paragraph", 0, 0, text="Name", role="title"),
        element("paragraph", 0, 2, text="page 1", role="pageFooter"),
        element("paragraph", 0, 2, text=" "),
        element("formula", 0, 3, latex="x^2"),
        element("picture", 0, 4, altDescription="", description="a cat"),
        element("keyValueRegion", 0, 5, pairs=[{"key": {"text": "k"}, "value": "v"}, {"key": "n", "value": {"value": "5"}}]),
        element("table", 0, 6, rowCount=2, columnCount=2, cells=cells),
        element("table", 0, 7, rowCount=1, columnCount=1, cells=[]),
    ]
    body, empty = json.dumps({"output": {"elements": elements}}), json.dumps({"output": {"elements": []}})
    rows = [(1, "r1", 200, body, DAY), (1, "r0", 200, empty, DAY), (1, "r9", 500, empty, DAY + dt.timedelta(1)), (2, "r2", 200, empty, DAY), (3, "r3", 200, "{", DAY)]
    made = replies.replies_to_markdown(spark.createDataFrame(rows, "file_id long, request_id string, http_status int, body string, received_at timestamp"))
    found = {r["file_id"]: (r["request_id"], r["blocks"], r["markdown"]) for r in made.collect()}
    blocks = ["# Name", "## Heading", "$$x^2$$", "a cat", "k: v\nn: 5", "| a\\|b | a\\|b |\n| --- | --- |\n|  | x y |", "- unordered", "last"]
    assert found == {1: ("r1", 8, "\n\n".join(blocks)), 2: ("r2", 0, "")}
