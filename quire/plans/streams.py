"""Streaming jobs run over a table folder: each call starts a fresh output and checkpoint.

The table's Parquet file is the landing source; the stream reads it with
``availableNow`` and stops when all of it has been processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.tables import read_table
from ..streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    return f"{run}/out", f"{run}/checkpoint"


def _source(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_ingest_files(spark: SparkSession, root: str) -> DataFrame:
    """Pages and rejects of source files ingested as a stream."""
    out, ckpt = _paths(spark, "stream-ingest")
    jobs.ingest_stream(spark, _source(root, "source_files"), read_table(spark, root, "source_files").schema, out, ckpt)
    return jobs.ingested_pages(spark, out)


def stream_redact_pages(spark: SparkSession, root: str) -> DataFrame:
    """Redacted pages of text files processed as a stream."""
    out, ckpt = _paths(spark, "stream-redact")
    jobs.redact_stream(spark, _source(root, "source_files"), read_table(spark, root, "source_files").schema, out, ckpt)
    return jobs.redacted_pages(spark, out)


def stream_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly usage totals per account from the request log read as a stream."""
    out, ckpt = _paths(spark, "stream-usage")
    jobs.usage_stream(spark, _source(root, "service_log"), read_table(spark, root, "service_log").schema, out, ckpt)
    return jobs.usage_totals(spark, out)
