"""Extraction and rendering jobs over the file corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import explode_rows
from ..functions.ranges import col_or_lit, resolve_range
from ..functions.text import utf8_text, word_count
from ..operators import extraction as ext
from ..operators import outputs as outs
from ..sources.files import with_media_type
from ..sources.html_pages import html_blocks, html_files
from ..sources.tables import read_table
from .corpus import corpus_pages, source_files
from .redaction import text_pages

KEYS = ["file_id", "page_index"]


def clip_range(pages: DataFrame, start=0, end=1) -> DataFrame:
    """Pages within [start, end] (negatives from the end), cut to the pages that exist."""
    n = F.col("page_count")
    s, e = resolve_range(col_or_lit(start), col_or_lit(end), n)
    return pages.filter(F.col("page_index").between(F.greatest(s, F.lit(0)), F.least(e, n - 1)))


def extract_text(spark: SparkSession, root: str, start=0, end=1) -> DataFrame:
    """Plain text and word count of every page in the range of every document."""
    pages = clip_range(text_pages(spark, root), start, end)
    return pages.select("file_id", "page_index", "text", word_count(F.col("text")).alias("words"))


def extract_structured_text(spark: SparkSession, root: str) -> DataFrame:
    """Lines and words of every page with offsets and boxes on a character grid."""
    return ext.structured_text(text_pages(spark, root), KEYS)


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the pipe-delimited tables of every page."""
    return ext.table_cells(text_pages(spark, root), KEYS)


def export_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted table as quoted CSV text with its dense size."""
    return ext.export_tables(text_pages(spark, root), KEYS)


def run_export_tables(spark: SparkSession, root: str, out: str) -> int:
    """Write one CSV file per table under ``out/<file_id>/<page_index>/<table_index>``."""
    tables = export_tables(spark, root)
    (
        tables.select("file_id", "page_index", "table_index", "csv")
        .repartition("file_id", "page_index", "table_index")
        .write.mode("overwrite")
        .partitionBy("file_id", "page_index", "table_index")
        .text(out)
    )
    return spark.read.text(out).select("file_id", "page_index", "table_index").distinct().count()


def extract_key_values(spark: SparkSession, root: str) -> DataFrame:
    """'Key: value' pairs of every page."""
    return ext.key_values(text_pages(spark, root), KEYS)


def key_value_map(spark: SparkSession, root: str) -> DataFrame:
    """One map of fields per document; the last repeat of a key wins."""
    return ext.key_value_map(extract_key_values(spark, root)).select("file_id", "fields", "invoice_number", "total_due")


def invoice_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoice number, customer, date, total and currency of invoice-like documents."""
    return ext.invoice_fields(key_value_map(spark, root))


def search_text(spark: SparkSession, root: str, term: str = "Total") -> DataFrame:
    """Pages containing ``term`` (case-sensitive) with occurrence and word counts."""
    return ext.search_text(corpus_pages(spark, root), term, KEYS)


def matching_documents(spark: SparkSession, root: str, term: str = "Total") -> DataFrame:
    """Each file with at least one page containing ``term``, once."""
    return search_text(spark, root, term).select("file_id").distinct()


def markdown_files(spark: SparkSession, root: str) -> DataFrame:
    files = with_media_type(source_files(spark, root)).filter(F.col("media_type") == "text/markdown")
    return files.select("file_id", utf8_text(F.col("content")).alias("text")).filter(F.col("text").isNotNull())


def chunk_markdown(spark: SparkSession, root: str) -> DataFrame:
    """Heading chunks of Markdown files with their heading paths."""
    return ext.chunk_markdown(markdown_files(spark, root), ["file_id"])


def web_chunks(spark: SparkSession, root: str) -> DataFrame:
    """HTML files turned into Markdown and cut into heading chunks."""
    html = html_files(source_files(spark, root))
    lines = ext.blocks_to_markdown(html_blocks(F.col("html")))
    chunks = explode_rows(html, ["file_id"], ext.heading_chunks(lines), "c")
    return chunks.select("file_id", "c.chunk_index", "c.heading", "c.path", "c.text")


def to_markdown(spark: SparkSession, root: str) -> DataFrame:
    """One Markdown string per document, pages in order."""
    return outs.to_markdown(corpus_pages(spark, root), "file_id")


def to_html(spark: SparkSession, root: str, layout: str = "page") -> DataFrame:
    """One HTML document per file, a section per page (or one flowing body)."""
    return outs.to_html(corpus_pages(spark, root), "file_id", layout)


def to_content_json(spark: SparkSession, root: str) -> DataFrame:
    """Each document as {pages:[{pageIndex, plainText, keyValuePairs}]}."""
    return outs.to_content_json(corpus_pages(spark, root), "file_id", plain=True, pairs=True)


def ocr_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Text of scanned pages rebuilt from their word boxes."""
    return ext.ocr_page_text(read_table(spark, root, "ocr_words"))


def assemble_ocr_text(spark: SparkSession, root: str, languages: tuple[str, ...] = ("eng", "deu", "fra")) -> DataFrame:
    """Text of scanned pages from word boxes grouped into lines and paragraphs.

    Only files that decode to no text of their own (PDF and image scans)
    take OCR text; each page row says which file type it came from.
    """
    lines = ext.assemble_ocr_lines(read_table(spark, root, "ocr_words"), languages)
    pages = ext.ocr_pages(lines)
    files = with_media_type(source_files(spark, root)).select("file_id", "media_type")
    scanned = files.filter(~F.col("media_type").isin("text/plain", "text/markdown", "text/html", "application/json"))
    return pages.join(scanned, "file_id", "left_semi").join(files, "file_id", "left")
