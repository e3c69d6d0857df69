"""Loading the corpus tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer tasks than cores.

    Large inputs already arrive in many splits and are left alone; a small
    file holding one row group (so one read task) is hash-partitioned once
    so that heavy per-row work (decoding, regexes) runs in parallel.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)
