"""Where a person's e-mail address occurs, to answer requests to see or erase personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import explode_rows
from ..functions.patterns import preset_pattern
from ..session import materialize


def addresses(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Each row's e-mail addresses in lower case, with how often the row's text holds them."""
    found = F.regexp_extract_all("text", F.lit(preset_pattern("email-address")), 0)
    each = explode_rows(texts.where("text is not null"), keys, found, "address")
    return each.groupBy(F.lower("address").alias("address"), *keys).agg(F.count(F.lit(1)).alias("matches"))


def trace_addresses(pages: DataFrame, notes: DataFrame, used: DataFrame) -> DataFrame:
    """Per address and file: pages and annotations that hold it, all its matches, and output documents made from those pages.

    ``pages`` has file_id, page_index and text, ``notes`` one row per
    annotation with file_id, source, annotation_id and text, ``used`` the
    out_doc_id of every page (file_id, page_index) that a document reuses.
    """
    key = ["address", "file_id"]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    # Counted and matched with the documents below; written once, as page texts cost far more than the addresses they hold.
    on_pages = materialize(addresses(pages, ["file_id", "page_index"]), "page-addresses")
    in_notes = addresses(notes, ["file_id", "source", "annotation_id"])
    reused = on_pages.join(used.distinct(), ["file_id", "page_index"]).select(*key, "out_doc_id").distinct()
    rows = (
        on_pages.select(*key, one.alias("pages"), none.alias("annotations"), "matches", none.alias("documents"))
        .unionByName(in_notes.select(*key, none.alias("pages"), one.alias("annotations"), "matches", none.alias("documents")))
        .unionByName(reused.select(*key, none.alias("pages"), none.alias("annotations"), none.alias("matches"), one.alias("documents")))
    )
    return rows.groupBy(*key).agg(*[F.sum(name).alias(name) for name in ("pages", "annotations", "matches", "documents")])
