"""Idempotent per-batch folders and the reader that merges them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def write_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to ``folder/batch_id=N``, replacing any earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def splitting_writer(
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    root: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
):
    """A foreachBatch function writing several derived tables of each batch.

    ``prepare`` (optional) turns the batch into the table the outputs derive
    from. With more than one output that table is persisted for the batch
    and released after the writes, so its work is done once per batch, not
    once per output; a lost executor recomputes it from the replayable batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table = prepare(batch) if prepare is not None else batch
        shared = len(outputs) > 1
        if shared:
            table = table.persist()
        try:
            for name, derive in outputs.items():
                write_batch(derive(table), f"{root}/{name}", batch_id)
        finally:
            if shared:
                table.unpersist()

    return write


def last_deliveries(files: DataFrame) -> DataFrame:
    """The latest upload of each file in a batch that holds several; equal times are settled by content."""
    deliveries = Window.partitionBy("file_id").orderBy(F.desc("uploaded_at"), F.sha2("content", 256), "path")
    return files.withColumn("_delivery", F.row_number().over(deliveries)).where("_delivery = 1").drop("_delivery")


def latest_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame | None:
    """Rows of the latest batch for each key; None while nothing has been written."""
    try:
        table = spark.read.parquet(folder)
    except AnalysisException:
        return None
    newest = table.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return table.join(newest, [*keys, BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)
