"""Streaming jobs over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import redaction as red
from ..plans.redaction import redacted_corpus
from ..sources.ingest import ingest_pages
from ..sources.tables import spread
from ..sources.text_pages import paginate_text
from .batches import last_deliveries, latest_rows, splitting_writer

LATENESS = "48 hours"
#: How many bytes of new files make one micro-batch. Each batch has a fixed cost, so batches must not get more numerous with the files.
BATCH_BYTES = 128 << 20


def _run(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(writer)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landing(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files matching ``source`` (a folder, file or glob) as a stream.

    Files of ``BATCH_BYTES`` together make one micro-batch, or ``files_per_batch``
    files where that is given. A path with an extension names files directly,
    and their folder is the base path.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    path = source.rstrip("/")
    folder, name = path.rsplit("/", 1)
    if "." in name and not any(ch in path for ch in "*?["):
        # A glob that matches exactly this file, since a plain file path cannot be a stream's base path.
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    if any(ch in path for ch in "*?["):
        reader = reader.option("basePath", folder)
    return reader.parquet(path)


def ingest_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Decode landing files to pages (and quarantine rows) exactly once per batch.

    Each batch is spread when it arrives in fewer splits than cores and
    decoded once for both outputs.
    """
    writer = splitting_writer(
        {
            "pages": lambda b: b,
            "quarantine": lambda b: b.filter(F.col("error").isNotNull()).select(
                "file_id", "tenant_id", F.col("error").alias("reason")
            ),
        },
        out,
        prepare=lambda b: ingest_pages(last_deliveries(spread(b, "file_id"))),
    )
    _run(read_landing(spark, source, schema, files_per_batch), writer, checkpoint)


def ingested_pages(spark: SparkSession, out: str) -> DataFrame | None:
    """The page table written by :func:`ingest_stream`: each file's latest delivery."""
    return latest_rows(spark, f"{out}/pages", ["file_id"])


def redact_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Redact the pages of landing text files; per page, so no state across batches.

    Each micro-batch of files is spread over the cluster when it arrives in
    fewer splits than cores, paginated and redacted once, and written as
    pages and as an audit of spans.
    """
    def redact(batch: DataFrame) -> DataFrame:
        return redacted_corpus(paginate_text(last_deliveries(spread(batch, "file_id")))).select(
            "file_id", "page_index", "text", F.col("spans").alias("marks"), F.col("covered").alias("chars_redacted"), "audit"
        )

    writer = splitting_writer(
        {
            "pages": lambda b: b.drop("audit"),
            "audit": lambda b: red.explode_marks(b, ["file_id", "page_index"], "audit").select(
                "file_id", "page_index", "start", "end", F.col("label").alias("preset")
            ),
        },
        out,
        prepare=redact,
    )
    _run(read_landing(spark, source, schema, files_per_batch), writer, checkpoint)


def redacted_pages(spark: SparkSession, out: str) -> DataFrame | None:
    return latest_rows(spark, f"{out}/pages", ["file_id"])


def usage_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Hourly usage per account with 48 hours of event-time lateness.

    Resent lines are dropped within the watermark; totals are kept in the
    state store and each batch writes the totals it changed.
    """
    lines = read_landing(spark, source, schema, files_per_batch).withColumn(
        "request_ts", F.col("request_ts").cast("timestamp")
    )
    deduped = lines.withWatermark("request_ts", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    totals = deduped.groupBy("account_id", F.window("request_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("pages").cast("long").alias("pages"),
        F.sum("credits").alias("credits"),
    )
    shaped = totals.select("account_id", F.col("w.start").alias("hour"), "requests", "pages", "credits")
    _run(shaped, splitting_writer({"totals": lambda b: b}, out), checkpoint, output_mode="update")


def usage_totals(spark: SparkSession, out: str) -> DataFrame | None:
    return latest_rows(spark, f"{out}/totals", ["account_id", "hour"])
