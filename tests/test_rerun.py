"""Files that arrive again: reruns, two deliveries at once, and the layout of stored pages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quire.plans import build, corpus
from quire.streaming import jobs


def folder() -> str:
    return tempfile.mkdtemp(prefix="rerun-", dir="/tmp")


def upload(files, path, **changes):
    files.withColumns({name: F.lit(value) for name, value in changes.items()}).write.parquet(path)
    return path


def first_text(spark, small):
    files = spark.read.parquet(os.path.join(small, "source_files.parquet"))
    return files.where("content_type = 'text/plain' and length(content) > 0").orderBy("file_id").limit(1)


def test_a_file_that_turns_bad_loses_its_pages(spark, small):
    file, out = first_text(spark, small), folder()
    good, bad = folder(), folder()
    upload(file, f"{good}/source_files.parquet", content=bytearray(b"one page"))
    upload(file, f"{bad}/source_files.parquet", content=bytearray(b"\xff\xfe\xff"))
    assert corpus.run_ingest(spark, good, out) == {"pages": 1, "quarantine": 0}
    assert corpus.run_ingest(spark, bad, out) == {"pages": 0, "quarantine": 1}


def test_two_deliveries_in_one_batch_count_once(spark, small):
    file, root, out = first_text(spark, small), folder(), folder()
    texts = [file.withColumns({"content": F.lit(bytearray(text)), "uploaded_at": F.lit(dt.datetime(2026, 1, day)).cast(file.schema["uploaded_at"].dataType)}) for day, text in ((2, b"new"), (1, b"old"))]
    texts[0].unionByName(texts[1]).coalesce(1).write.parquet(f"{root}/drop")
    jobs.ingest_stream(spark, f"{root}/*", file.schema, f"{out}/data", f"{out}/_checkpoint")
    assert [r["text"] for r in jobs.ingested_pages(spark, f"{out}/data").collect()] == ["new"]


def test_pages_of_a_document_lie_together(spark, small):
    out = folder()
    corpus.run_optimize(spark, small, out)
    pages = spark.read.parquet(f"{out}/pages")
    spread = pages.select("file_id", F.input_file_name().alias("part")).groupBy("file_id").agg(F.countDistinct("part").alias("files"))
    assert spread.agg(F.max("files")).first()[0] <= 2
    assert pages.count() == corpus.corpus_pages(spark, small).count()
    assets = spark.read.parquet(f"{out}/assets")
    assert assets.count() == assets.select("sha256").distinct().count() > 0


def test_a_build_writes_outputs_rejects_and_annotations(spark, small):
    out = folder()
    counts = build.run_build(spark, small, out)
    requests = build.output_requests(spark, small).count()
    assert sum(counts.values()) == requests > 0
    notes = spark.read.parquet(f"{out}/annotations")
    rejected = spark.read.parquet(f"{out}/rejects").where("status = 'failed'")
    assert notes.join(rejected, "out_doc_id", "left_semi").count() == 0
    assert spark.read.parquet(f"{out}/missing_imports").columns[0] == "out_doc_id"
