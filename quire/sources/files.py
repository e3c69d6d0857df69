"""Uploaded files: media types, manifest audit and UTF-8 decoding.

``source_files`` holds one uploaded file per row with its bytes inline.
Everything here is row-local: one projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import media_type, utf8_text

REMOTE = r"(?i)^(https?|ftp)://[^/]+"


def with_media_type(files: DataFrame) -> DataFrame:
    return files.withColumn("media_type", media_type(F.col("content_type"), F.col("path")))


def is_remote(path: Column) -> Column:
    """Scheme http, https or ftp (any case) followed by a non-empty host."""
    return F.coalesce(path.rlike(REMOTE), F.lit(False))


def file_name(filename: Column, path: Column) -> Column:
    """The given filename, else the path's last segment, else 'document'."""
    tail = F.substring_index(path, "/", -1)
    derived = F.when(F.coalesce(tail, F.lit("")) == "", F.lit("document")).otherwise(tail)
    return F.coalesce(filename, derived)


def validate_file_manifest(files: DataFrame) -> DataFrame:
    """Audit each file: location, bytes present, PDF magic, checksum and length."""
    content = F.col("content")
    n_bytes = F.octet_length(content)
    digest = F.sha2(content, 256)
    has_content = content.isNotNull() & (n_bytes > 0)
    sha_ok = F.when(
        F.col("declared_sha256").isNotNull() & content.isNotNull(),
        F.lower(F.col("declared_sha256")) == digest,
    )
    length_ok = F.when(
        F.col("declared_length").isNotNull() & content.isNotNull(),
        F.col("declared_length") == n_bytes,
    )
    magic = F.coalesce(F.substring(content, 1, 5) == F.lit(bytearray(b"%PDF-")), F.lit(False))
    return files.select(
        "file_id",
        is_remote(F.col("path")).alias("is_remote"),
        F.coalesce(has_content, F.lit(False)).alias("has_content"),
        magic.alias("is_pdf"),
        sha_ok.alias("sha256_ok"),
        length_ok.alias("length_ok"),
        file_name(F.col("filename"), F.col("path")).alias("name"),
        (
            F.coalesce(has_content, F.lit(False))
            & F.coalesce(sha_ok, F.lit(True))
            & F.coalesce(length_ok, F.lit(True))
        ).alias("valid"),
    )


def decoded_text(files: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 decoded content, null when invalid or absent)."""
    return files.withColumn("text", utf8_text(F.col("content")))


def read_files(files: DataFrame) -> DataFrame:
    """Each file as its bytes with a base name and media type: file_id, name, media_type, length, content.

    The name is the given filename, else the last segment of the path, else
    'document' for unnamed bytes.
    """
    return with_media_type(files).select(
        "file_id",
        file_name(F.col("filename"), F.col("path")).alias("name"),
        "media_type",
        F.octet_length("content").cast("long").alias("length"),
        "content",
    )


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``path`` (any file system Spark reads) as path, name, content, length, modified.

    Spark's ``binaryFile`` source lists and reads the files in parallel;
    ``glob`` filters names (e.g. ``*.md``). Files whose names start with
    ``_`` or ``.`` are skipped by Spark's listing.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(
        "path",
        file_name(F.lit(None).cast("string"), F.col("path")).alias("name"),
        "content",
        "length",
        F.col("modificationTime").alias("modified"),
    )
