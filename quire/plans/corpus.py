"""Corpus jobs: decode uploaded files to pages, audit them, size the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import files as file_ops
from ..sources import ingest
from ..sources.content_json import read_content_json as _read_content_json
from ..sources.files import read_files as _read_files
from ..sources.files import validate_file_manifest as _validate
from ..sources.html_pages import html_to_pages as _html_to_pages
from ..sources.tables import read_table, spread
from ..sources.text_pages import paginate_text as _paginate_text


def source_files(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded files, spread over the cluster by file_id when the scan is narrow."""
    return spread(read_table(spark, root, "source_files"), "file_id")


def corpus_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of every text, Markdown and HTML file: file_id, page_index, page_count, text."""
    return ingest.document_pages(source_files(spark, root))


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded file's bytes with its base name, media type and length."""
    return _read_files(source_files(spark, root))


def paginate_text(spark: SparkSession, root: str) -> DataFrame:
    """Text and Markdown files as pages of five lines, breaking at form feeds."""
    return _paginate_text(source_files(spark, root)).select("file_id", "page_index", "page_count", "text", "n_lines")


def html_to_pages(spark: SparkSession, root: str) -> DataFrame:
    """HTML files as text pages of their blocks, tolerating broken markup."""
    return _html_to_pages(source_files(spark, root)).select("file_id", "page_index", "page_count", "text", "title")


def validate_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every uploaded file: location, bytes, PDF magic, checksum and length."""
    return _validate(source_files(spark, root))


def ingest_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Pages of every decodable file plus one quarantine row per rejected file."""
    return ingest.ingest_pages(source_files(spark, root))


def decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per media type after routing files to their decoders."""
    return ingest.decode_documents(source_files(spark, root))["summary"]


def read_content_json(spark: SparkSession, root: str) -> DataFrame:
    """Stored page-content JSON files as page rows with pair and cell counts."""
    return _read_content_json(source_files(spark, root))["pages"]


def corpus_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, distinct contents, pages and remote files per tenant and media type."""
    return file_ops.corpus_inventory(source_files(spark, root))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Files with byte-identical contents, each pointing at the earliest upload."""
    return file_ops.duplicate_files(source_files(spark, root))


def optimize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Bytes saved per tenant by storing equal contents once and dropping images."""
    return file_ops.optimize_corpus(source_files(spark, root))["report"]


def run_optimize(spark: SparkSession, root: str, out: str, drop_images: bool = True) -> None:
    """Write each distinct content once (``assets``), and all pages so that those of a document lie together (``pages``).

    Pages are sorted by file and page over ranges of files. A reader that asks
    for one document opens the one or two Parquet files whose range holds it.
    """
    file_ops.optimize_corpus(source_files(spark, root), drop_images)["assets"].write.mode("overwrite").parquet(f"{out}/assets")
    order = ["file_id", "page_index"]
    pages = corpus_pages(spark, root).repartitionByRange(*order).sortWithinPartitions(*order)
    pages.write.mode("overwrite").parquet(f"{out}/pages")


def run_ingest(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the page table (partitioned by tenant), the quarantine and the manifest audit.

    A rerun over the same files replaces their rows: pages of the files in
    this run replace any earlier rows of the same file_id in ``out/pages``,
    also where a file can no longer be decoded.
    Returns row counts per output.
    """
    from ..plans.writes import upsert_by_key

    files = source_files(spark, root)
    audit = _validate(files)
    audit.write.mode("overwrite").parquet(f"{out}/manifest")
    pages = ingest.ingest_pages(files)
    good = pages.filter(F.col("error").isNull())
    quarantine = pages.filter(F.col("error").isNotNull()).select("file_id", "tenant_id", F.col("error").alias("reason"))
    n_pages = upsert_by_key(spark, good, f"{out}/pages", ["file_id"], partition_by=["tenant_id"], replaced=files)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return {"pages": n_pages, "quarantine": spark.read.parquet(f"{out}/quarantine").count()}
