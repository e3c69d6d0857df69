"""Writing helpers: keyed upserts into Parquet folders that survive lost executors.

A rerun must replace the rows of the keys it carries and keep all others.
The merged result is first written to a staging folder under the session's
checkpoint root (``spark.checkpoint.dir``, a shared file system on a
cluster) and then copied over the target, so the target is never read and
overwritten by the same job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..session import scratch_path


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def upsert_by_key(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str] | None = None,
    replaced: DataFrame | None = None,
) -> int:
    """Replace rows of ``path`` whose keys appear in ``replaced``, by default ``rows`` itself; return the table's row count."""
    merged = rows
    if _exists(spark, path):
        earlier = spark.read.parquet(path)
        kept = earlier.join((rows if replaced is None else replaced).select(*keys).distinct(), keys, "left_anti")
        merged = kept.unionByName(rows, allowMissingColumns=True)
    staging = scratch_path(spark, f"staging-{uuid.uuid4().hex}")
    # Not partitioned, so that the schema is kept even if no row is left.
    merged.write.parquet(staging)
    staged = spark.read.parquet(staging)
    out = staged.write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)
    return staged.count()
