"""File-level reports: inventory, exact duplicates and storage savings.

Contents are compared by SHA-256, computed in the scan's projection so the
bytes themselves never cross a shuffle. Groups of equal contents are found
with an aggregate (combined map-side, so one very common content does not
land whole in one task) and joined back, instead of a window over the hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import HTML_TYPE, TEXT_TYPES, utf8_text
from ..sources.files import is_remote, with_media_type
from ..sources.html_pages import html_blocks
from ..sources.text_pages import LINES_PER_PAGE, chunk_lines, text_to_pages


def _page_count(per_page: int = LINES_PER_PAGE):
    text = utf8_text(F.col("content"))
    mt = F.col("media_type")
    ok = (F.octet_length("content") > 0) & text.isNotNull()
    return (
        F.when(ok & mt.isin(*TEXT_TYPES), F.size(text_to_pages(text, per_page)))
        .when(ok & (mt == HTML_TYPE), F.size(chunk_lines(F.transform(html_blocks(text), lambda b: b["text"]), per_page)))
        .otherwise(F.lit(0))
    )


def corpus_inventory(files: DataFrame, per_page: int = LINES_PER_PAGE) -> DataFrame:
    """Files, bytes, distinct contents, pages and remote files per (tenant, media type)."""
    typed = with_media_type(files)
    per_file = typed.select(
        "tenant_id",
        "media_type",
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("n_bytes"),
        F.when(F.col("content").isNotNull(), F.sha2("content", 256)).alias("sha"),
        _page_count(per_page).cast("long").alias("n_pages"),
        is_remote(F.col("path")).cast("long").alias("is_remote"),
    )
    return per_file.groupBy("tenant_id", "media_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n_bytes").cast("long").alias("bytes"),
        F.countDistinct("sha").alias("distinct_contents"),
        F.sum("n_pages").cast("long").alias("pages"),
        F.sum("is_remote").cast("long").alias("remote"),
    )


def content_hashes(files: DataFrame) -> DataFrame:
    """file_id, sha256, uploaded_at, n_bytes for files with non-empty content."""
    return files.filter(F.octet_length("content") > 0).select(
        "file_id",
        F.sha2("content", 256).alias("sha256"),
        "uploaded_at",
        F.octet_length("content").cast("long").alias("n_bytes"),
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's; the earliest upload is the original."""
    hashed = content_hashes(files)
    groups = (
        hashed.groupBy("sha256")
        .agg(
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.min(F.struct("uploaded_at", "file_id")).alias("_first"),
        )
        .filter(F.col("copies") >= 2)
        .select("sha256", "copies", F.col("_first.file_id").alias("original_id"))
    )
    return hashed.join(groups, "sha256").select("file_id", "sha256", "original_id", "copies")


def optimize_corpus(files: DataFrame, drop_images: bool = True) -> dict[str, DataFrame]:
    """Per-tenant storage report and an asset table holding each distinct content once.

    ``report``: files, bytes, unique_bytes (each distinct content of the tenant
    once), image_bytes (PNG content), saved = bytes - unique_bytes.
    ``assets``: sha256, media_type, content; image contents are left out when
    ``drop_images`` is set.
    """
    typed = with_media_type(files)
    per_file = typed.select(
        "file_id",
        "tenant_id",
        "media_type",
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("n_bytes"),
        F.when(F.col("content").isNotNull(), F.sha2("content", 256)).alias("sha256"),
    )
    unique = (
        per_file.filter(F.col("sha256").isNotNull())
        .groupBy("tenant_id", "sha256")
        .agg(F.max("n_bytes").alias("n_bytes"))
        .groupBy("tenant_id")
        .agg(F.sum("n_bytes").cast("long").alias("unique_bytes"))
    )
    totals = per_file.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n_bytes").cast("long").alias("bytes"),
        F.sum(F.when(F.col("media_type") == "image/png", F.col("n_bytes")).otherwise(0)).cast("long").alias("image_bytes"),
    )
    report = totals.join(unique, "tenant_id", "left").select(
        "tenant_id",
        "files",
        "bytes",
        F.coalesce("unique_bytes", F.lit(0)).cast("long").alias("unique_bytes"),
        "image_bytes",
        (F.col("bytes") - F.coalesce("unique_bytes", F.lit(0))).cast("long").alias("saved"),
    )
    keep = per_file.filter(F.col("sha256").isNotNull())
    if drop_images:
        keep = keep.filter(F.coalesce(F.col("media_type"), F.lit("")) != "image/png")
    representatives = keep.groupBy("sha256").agg(F.min("file_id").alias("file_id"))
    assets = (
        typed.join(representatives, "file_id", "left_semi")
        .select(F.sha2("content", 256).alias("sha256"), "media_type", "content")
    )
    return {"report": report, "assets": assets}
