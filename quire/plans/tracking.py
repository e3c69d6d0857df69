"""Jobs over everything a corpus holds: number its pages, and trace personal data through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import numbering, tracing
from ..operators.layout import LETTER
from ..session import materialize
from ..sources.tables import read_table
from .annotations import current_annotations, import_xfdf
from .build import assemble_documents
from .corpus import ingest_source_files
from .scans import searchable_corpus


def number_corpus_pages(spark: SparkSession, root: str) -> DataFrame:
    """One running number over all pages of each tenant's files, decoded or scanned, with a label to stamp on the page."""
    decoded = materialize(ingest_source_files(spark, root).select("file_id", "page_index", "error"), "decoded-pages")
    others = decoded.where("error is not null").select("file_id")
    scanned = read_table(spark, root, "ocr_words").select("file_id", "page_index").distinct().join(others, "file_id", "left_semi")
    pages = decoded.where("error is null").select("file_id", "page_index").unionByName(scanned)
    return numbering.number_pages(pages, read_table(spark, root, "source_files"))


def run_number_pages(spark: SparkSession, root: str, out: str) -> None:
    """Write the page numbers (``pages``) and a text watermark with each page's label at its bottom edge (``watermarks``)."""
    number_corpus_pages(spark, root).write.mode("overwrite").parquet(f"{out}/pages")
    width, height = LETTER
    box = {"x": 0.0, "y": height - 20.0, "width": width, "height": 20.0, "rotation": 0.0, "opacity": 1.0}
    marks = spark.read.parquet(f"{out}/pages").select(
        "file_id", "page_index", F.lit("text").alias("kind"), F.col("label").alias("text"), *[F.lit(value).alias(name) for name, value in box.items()]
    )
    marks.write.mode("overwrite").parquet(f"{out}/watermarks")


def trace_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Everywhere each e-mail address occurs: pages, annotations, and documents made from those pages, per file."""
    files = read_table(spark, root, "source_files").select("file_id", "tenant_id")
    fields = ["file_id", "annotation_id", "text"]
    notes = current_annotations(spark, root).select(*fields, F.lit("bundle").alias("source"))
    notes = notes.unionByName(import_xfdf(spark, root).select(*fields, F.lit("xfdf").alias("source")))
    used = assemble_documents(spark, root).where("src_page_index is not null")
    used = used.select("out_doc_id", F.col("src_file_id").alias("file_id"), F.col("src_page_index").alias("page_index"))
    traced = tracing.trace_addresses(searchable_corpus(spark, root).select("file_id", "page_index", "text"), notes, used)
    return traced.join(files, "file_id").select("address", "file_id", "tenant_id", "pages", "annotations", "matches", "documents")
