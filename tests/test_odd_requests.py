"""Odd markup, requests and imports, each with the result that its job defines."""

import pytest
from pyspark.sql import functions as F
from quire.operators import  assembly, extraction, redaction
from quire.sources import html_pages

from tests.conftest import pages_frame

PARTS = "out_doc_id long, part_index int, kind string, src_file_id long, layer string, page_start int, page_end int"


def test_inline_tags_and_character_references(spark):
    html = "<p>To<b>ta</b>l<br>caf&eacute; &euro;5 &#8364; &#x1F600; &amp;lt; &amp;eacute; &nope; &#55296; a&nbsp;b</p>"
    text = spark.createDataFrame([(html,)], "h string").select(html_pages.html_blocks(F.col("h"))[0]["text"]).first()[0]
    assert text == "Total café €5 € 😀 &lt; &eacute; &nope; &#55296; a b"


def test_layers_of_stored_documents(spark):
    rows = [(1, 0, "document", 7, " Final ", None, None)] * 2 + [(1, 0, "document", 7, "review", 0, 0), (1, 1, "document", 7, " ", 5, 9), (1, 2, "document", 8, None, None, None)]
    files = spark.createDataFrame([(7,)], "file_id long")
    layers = spark.createDataFrame([(7, "FINAL"), (7, "final ")], "file_id long, layer string")
    got = assembly.lookup_documents(spark.createDataFrame(rows, PARTS), pages_frame(spark, {7: ["a", "b"]}), files, layers).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, True, False, 1), (1, 0, True, True, 2), (1, 1, True, True, 0), (1, 2, False, False, 0)]


def test_many_headings_chunk_quickly(spark):
    text = "\n".join(f"# h{i}\nbody {i}" for i in range(3000))
    chunks = extraction.chunk_markdown(spark.createDataFrame([(1, text)], "id int, text string"), ["id"])
    last = chunks.orderBy(F.desc("chunk_index")).first()
    assert (last["chunk_index"], last["heading"], last["text"]) == (2999, "h2999", "# h2999\nbody 2999")


def test_a_match_without_characters_is_an_error(spark):
    rows = spark.createDataFrame([("banana",)], "t string")
    with pytest.raises(Exception, match="without any character"):
        rows.select(redaction.regex_marks(F.col("t"), "(?=a)")).collect()
