"""Jobs over scanned pages: black out personal data, and give every page of the corpus a text to search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extraction as ext
from ..operators import scans
from ..session import materialize
from ..sources.ingest import ingest_pages
from ..sources.parse_json import REPLY, latest_reply
from ..sources.tables import read_table
from .corpus import source_files

#: A name to black out besides the personal-data classes.
LITERALS = ("ven dor",)


def redact_scans(spark: SparkSession, root: str) -> DataFrame:
    """The box of every recognised word that personal data touches, one row a word."""
    words = scans.blacked_words(read_table(spark, root, "ocr_words"), literals=LITERALS)
    return words.where("black").select("file_id", "page_index", *scans.BOX)


def run_redact_scans(spark: SparkSession, root: str, out: str) -> None:
    """Write the words of all page texts with personal data blanked (``words``), and the boxes to black out (``boxes``).

    Neither holds any text that a search matches.
    """
    words = scans.blacked_words(read_table(spark, root, "ocr_words"), literals=LITERALS)
    blanked = words.withColumn("word", scans.blanked_word(F.col("word"), F.col("black")))
    blanked.write.mode("overwrite").parquet(f"{out}/words")
    spark.read.parquet(f"{out}/words").where("black").select("file_id", "page_index", *scans.BOX).write.mode("overwrite").parquet(f"{out}/boxes")


def reply_pages(replies: DataFrame) -> DataFrame:
    """file_id, page_index and text from the elements of each file's latest usable reply, in reading order."""
    found = latest_reply(replies, F.from_json("body", REPLY)["output"]["elements"])
    element = found.select("file_id", F.posexplode("found").alias("place", "e")).where(F.col("e.text").rlike(r"(?U)\S") & F.col("e.page.pageIndex").isNotNull())
    # Elements without a reading order follow the others.
    entry = F.struct(F.coalesce("e.readingOrder", F.lit(2**31 - 1)).alias("order"), "place", F.col("e.text").alias("text"))
    pages = element.groupBy("file_id", F.col("e.page.pageIndex").alias("page_index")).agg(F.array_sort(F.collect_list(entry)).alias("parts"))
    return pages.select("file_id", "page_index", F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"))


def searchable_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every page of every file with one text: the file's own, else its recognised words, else its latest parse reply.

    ``origin`` says which (file, ocr, reply). A file without any text has one
    row without page and text, with origin none.
    """
    files = source_files(spark, root)
    decoded = materialize(ingest_pages(files), "ingested-pages")
    own = decoded.where("error is null").select("file_id", "tenant_id", "page_index", "text", F.lit("file").alias("origin"))
    others = decoded.where("error is not null").select("file_id", "tenant_id")
    read = ext.ocr_page_text(read_table(spark, root, "ocr_words")).select("file_id", "page_index", F.col("text").alias("ocr"))
    replied = reply_pages(read_table(spark, root, "parse_replies")).select("file_id", "page_index", F.col("text").alias("reply"))
    seen = F.col("ocr").rlike(r"(?U)\S")
    best = read.join(replied, ["file_id", "page_index"], "full").select(
        "file_id", "page_index", F.when(seen, F.col("ocr")).otherwise(F.col("reply")).alias("text"), F.when(seen, "ocr").otherwise("reply").alias("origin")
    )
    rest = others.join(best.where("text is not null"), "file_id", "left")
    return own.unionByName(rest.withColumn("origin", F.coalesce("origin", F.lit("none"))))


def run_searchable_corpus(spark: SparkSession, root: str, out: str) -> None:
    """Write the page table (``pages``) and the files left without text (``without_text``)."""
    pages = materialize(searchable_corpus(spark, root), "searchable-pages")
    pages.where("origin <> 'none'").write.mode("overwrite").parquet(f"{out}/pages")
    pages.where("origin = 'none'").select("file_id", "tenant_id").write.mode("overwrite").parquet(f"{out}/without_text")
