"""Stored parse replies as Markdown, so that files parsed once can be read and indexed without another request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import variant_string
from ..sources.parse_json import grid_row, latest_reply

ELEMENTS = """output struct<elements: array<struct<type: string, role: string, readingOrder: int, page: struct<pageIndex: int>,
    text: string, latex: string, altDescription: string, description: string, rowCount: int, columnCount: int,
    cells: array<struct<row: int, column: int, rowSpan: int, colSpan: int, text: string>>,
    pairs: array<struct<key: variant, value: variant>>>>>"""

#: What stands before a paragraph of each role, in lower case.
PREFIXES = {"title": "# ", "sectionheading": "## ", "heading": "## ", "sectionheader": "## ", "listitem": "- "}
#: Roles of what repeats on every page, in lower case.
FURNITURE = ("header", "footer", "pageheader", "pagefooter", "pagenumber")


def filled(text: Column) -> Column:
    """The text, or null if it is blank."""
    return F.when(text.rlike(r"(?U)\S"), text)


def pair_text(value: Column) -> Column:
    """A key or value given as a string or in the field text or value."""
    inner = [F.try_variant_get(value, f"$.{name}", "string") for name in ("text", "value")]
    return F.coalesce(variant_string(value), *inner, F.lit(""))


def table_markdown(e: Column) -> Column:
    """A table's full grid as a Markdown table; null if no cell holds text."""

    def line(row: Column) -> Column:
        texts = F.transform(grid_row(e["cells"], e["columnCount"], row), lambda t: F.translate(F.replace(t, F.lit("|"), F.lit("\\|")), "\n", " "))
        return F.concat(F.lit("| "), F.array_join(texts, " | "), F.lit(" |"))

    rule = F.concat(F.lit("|"), F.repeat(F.lit(" --- |"), e["columnCount"]))
    lines = F.transform(F.sequence(F.lit(0), e["rowCount"] - 1), line)
    table = F.array_join(F.concat(F.slice(lines, 1, 1), F.array(rule), F.slice(lines, 2, e["rowCount"])), "\n")
    written = F.exists(e["cells"], lambda c: F.coalesce(c["text"].rlike(r"(?U)\S"), F.lit(False)))
    return F.when((e["rowCount"] > 0) & (e["columnCount"] > 0) & written, table)


def element_markdown(e: Column) -> Column:
    """One element as a Markdown block; null for page furniture and elements without content."""
    kind, role = e["type"], F.lower(F.coalesce(e["role"], F.lit("")))
    prefixes = F.create_map(*[F.lit(word) for pair in PREFIXES.items() for word in pair])
    pairs = F.transform(e["pairs"], lambda p: F.struct(pair_text(p["key"]).alias("k"), pair_text(p["value"]).alias("v")))
    told = F.filter(pairs, lambda p: F.concat(p["k"], p["v"]).rlike(r"(?U)\S"))
    return (
        F.when((kind == "paragraph") & ~role.isin(*FURNITURE), F.concat(F.coalesce(F.try_element_at(prefixes, role), F.lit("")), filled(e["text"])))
        .when(kind == "handwriting", filled(e["text"]))
        .when(kind == "formula", F.concat(F.lit("$$"), filled(e["latex"]), F.lit("$$")))
        .when(kind == "picture", F.coalesce(filled(e["altDescription"]), filled(e["description"])))
        .when(kind == "keyValueRegion", filled(F.array_join(F.transform(told, lambda p: F.concat(p["k"], F.lit(": "), p["v"])), "\n")))
        .when(kind == "table", table_markdown(e))
    )


def replies_to_markdown(replies: DataFrame) -> DataFrame:
    """Markdown of each file's latest usable spatial reply, in page and reading order: file_id, request_id, blocks, markdown."""
    found = latest_reply(replies, F.from_json("body", ELEMENTS)["output"]["elements"])
    element = found.select("file_id", "request_id", F.posexplode_outer("found").alias("place", "e"))
    last = F.lit(2**31 - 1)
    entry = F.struct(
        F.coalesce("e.page.pageIndex", last).alias("page"),
        F.coalesce("e.readingOrder", last).alias("order"),
        "place",
        element_markdown(F.col("e")).alias("block"),
    )
    files = element.select("file_id", "request_id", entry.alias("entry")).groupBy("file_id", "request_id")
    listed = files.agg(F.array_sort(F.collect_list(F.when(F.col("entry.block").isNotNull(), F.col("entry")))).alias("entries"))
    return listed.select(
        "file_id", "request_id", F.size("entries").alias("blocks"), F.array_join(F.transform("entries", lambda x: x["block"]), "\n\n").alias("markdown")
    )
