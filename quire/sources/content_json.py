"""Stored page-content JSON (``{pages: [...]}``) to pages, cells and pairs.

The JSON is parsed once per file with a fixed schema (``from_json``), never
inferred. Keys that are sometimes a string and sometimes ``{text}`` are read
as raw JSON text and resolved afterwards; table cells accept both the
``colIndex`` and the ``columnIndex`` spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import explode_rows
from ..functions.text import JSON_TYPE, is_json_object, utf8_text
from .files import with_media_type

CELL = T.StructType(
    [
        T.StructField("rowIndex", T.IntegerType()),
        T.StructField("colIndex", T.IntegerType()),
        T.StructField("columnIndex", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)
PAIR = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)
PAGE = T.StructType(
    [
        T.StructField("pageIndex", T.IntegerType()),
        T.StructField("plainText", T.StringType()),
        T.StructField("keyValuePairs", T.ArrayType(PAIR)),
        T.StructField("tables", T.ArrayType(T.StructType([T.StructField("cells", T.ArrayType(CELL))]))),
    ]
)
CONTENT = T.StructType([T.StructField("pages", T.ArrayType(PAGE))])


def text_or_value(raw: Column) -> Column:
    """A field given either as a plain string or as an object ``{text}``."""
    return F.when(F.trim(raw).startswith("{"), F.get_json_object(raw, "$.text")).otherwise(raw)


def parsed_content(files: DataFrame) -> DataFrame:
    """JSON files with ``doc`` (parsed) or null when the bytes are not page-content JSON."""
    typed = with_media_type(files) if "media_type" not in files.columns else files
    js = typed.filter(F.col("media_type") == JSON_TYPE).withColumn("json_text", utf8_text(F.col("content")))
    ok = is_json_object(F.col("json_text"))
    doc = F.from_json(F.col("json_text"), CONTENT)
    return js.withColumn("doc", F.when(ok & doc["pages"].isNotNull(), doc))


def content_pages(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per page entry: page_index (pageIndex or position), plain_text, pairs, tables."""
    keep = keep or ["file_id"]
    parsed = parsed_content(files).filter(F.col("doc").isNotNull())
    return explode_rows(parsed, keep, "doc.pages", "page", position="position").select(
        *keep,
        F.coalesce(F.col("page.pageIndex"), F.col("position")).cast("int").alias("page_index"),
        F.col("position").cast("int").alias("position"),
        F.col("page.plainText").alias("plain_text"),
        F.col("page.keyValuePairs").alias("pairs"),
        F.col("page.tables").alias("tables"),
    )


def read_content_json(files: DataFrame) -> dict[str, DataFrame]:
    """Pages, cells and pairs of stored page-content JSON files."""
    pages = content_pages(files)
    n_cells = F.when(F.col("tables").isNull(), F.lit(0)).otherwise(
        F.aggregate(
            "tables",
            F.lit(0),
            lambda acc, t: acc + F.when(t["cells"].isNull(), F.lit(0)).otherwise(F.size(t["cells"])),
        )
    )
    summary = pages.select(
        "file_id",
        "page_index",
        "plain_text",
        F.coalesce(F.size("pairs"), F.lit(0)).cast("int").alias("n_pairs"),
        F.greatest(n_cells, F.lit(0)).cast("int").alias("n_cells"),
    )
    cells = (
        pages.select("file_id", "page_index", F.posexplode("tables").alias("table_index", "table"))
        .select("file_id", "page_index", "table_index", F.explode("table.cells").alias("cell"))
        .select(
            "file_id",
            "page_index",
            F.col("table_index").cast("int"),
            F.col("cell.rowIndex").alias("row"),
            F.coalesce("cell.colIndex", "cell.columnIndex").alias("col"),
            F.col("cell.text").alias("text"),
        )
    )
    pairs = pages.select("file_id", "page_index", F.posexplode("pairs").alias("pair_index", "pair")).select(
        "file_id",
        "page_index",
        F.col("pair_index").cast("int"),
        text_or_value(F.col("pair.key")).alias("key"),
        text_or_value(F.col("pair.value")).alias("value"),
        F.col("pair.confidence").alias("confidence"),
    )
    return {"pages": summary, "cells": cells, "pairs": pairs}
