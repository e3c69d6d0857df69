"""Tables that are replaced as a whole, each version in a folder of its own.

Readers take the newest complete version, so a table can be read while its
successor is written, and a job that fails midway leaves no trace in it.
Earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbers of all versions in ``path``, and whether each is complete."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = {}
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("version-"):
            found[int(name.removeprefix("version-"))] = files.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def last_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table in ``path``, or None if there is none."""
    complete = [number for number, done in _versions(spark, path).items() if done]
    return spark.read.parquet(f"{path}/version-{max(complete):08d}") if complete else None


def write_snapshot(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the next version. ``rows`` may read earlier ones."""
    number = max(_versions(spark, path), default=0) + 1
    rows.write.parquet(f"{path}/version-{number:08d}")
