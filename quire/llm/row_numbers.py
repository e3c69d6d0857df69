"""Global row numbers without a single sorting task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: monotonically_increasing_id keeps the partition above this bit and the row's place below it.
PLACE_BITS = 33


def number_rows(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number rows 0, 1, 2, ... in the order of ``order``, each task sorting only its own range.

    Ranges of the order are dealt to tasks, each task counts its rows, and
    the counts (one row per task) turn places within a task into global
    numbers. The sorted rows are written once, so the numbers don't change
    when a task is run again. Rows equal in ``order`` get adjacent numbers.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumn("_at", F.monotonically_increasing_id()), "numbered-rows")
    placed = placed.withColumn("_task", F.shiftright("_at", PLACE_BITS))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_task").agg(F.count("*").alias("_rows"))
    bases = counts.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(F.broadcast(bases), "_task").withColumn(name, F.col("_base") + place).drop("_task", "_base", "_at")
