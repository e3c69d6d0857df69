"""Streaming ingest equals the batch job across batches and restarts."""

from __future__ import annotations

import os
import tempfile

from quire.sources.ingest import ingest_pages
from quire.streaming import jobs


def test_stream_matches_batch_with_restart(spark, small):
    files = spark.read.parquet(os.path.join(small, "source_files.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    ckpt = os.path.join(out, "_checkpoint")
    parts = files.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(landing, f"drop={i}"))
    jobs.ingest_stream(spark, f"{landing}/*", files.schema, f"{out}/data", ckpt)
    parts[2].write.parquet(os.path.join(landing, "drop=2"))
    # A second run resumes from the checkpoint and only sees the new drop.
    jobs.ingest_stream(spark, f"{landing}/*", files.schema, f"{out}/data", ckpt)
    jobs.ingest_stream(spark, f"{landing}/*", files.schema, f"{out}/data", ckpt)
    streamed = jobs.ingested_pages(spark, f"{out}/data")
    batch = ingest_pages(files)
    cols = ["file_id", "tenant_id", "page_index", "page_count", "text", "error"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0


def test_small_files_share_a_batch(spark):
    """Usage totals of six files, one of which holds a line sent again; the request lines are made up for the test."""
    top = tempfile.mkdtemp(prefix="usage-", dir="/tmp")
    schema = "request_id string, account_id string, pages int, credits double, request_ts timestamp"
    times = spark.range(6).selectExpr(
        "concat('r', id % 5) as request_id", "'a' as account_id", "2 as pages", "1.5D as credits", "timestamp'2026-01-01 10:00:00' as request_ts"
    )
    times.repartition(6, "request_id").write.option("maxRecordsPerFile", 1).parquet(f"{top}/log.parquet")
    jobs.usage_stream(spark, f"{top}/log.parquet", spark.createDataFrame([], schema).schema, f"{top}/out", f"{top}/checkpoint")
    assert [tuple(r)[2:] for r in jobs.usage_totals(spark, f"{top}/out").collect()] == [(5, 10, 7.5)]
    written = [b for b in os.listdir(f"{top}/out/totals") if spark.read.parquet(f"{top}/out/totals/{b}").count()]
    assert written == ["batch_id=0"]
