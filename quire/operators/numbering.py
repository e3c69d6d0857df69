"""Running page numbers over all files of a tenant, as productions of documents need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def number_pages(pages: DataFrame, files: DataFrame) -> DataFrame:
    """tenant_id, number, file_id, page_index and label of every page in ``pages`` (file_id, page_index).

    Each tenant's pages are numbered from 1 without gaps, by the time of
    upload, file and page. Files are sorted into ranges over the cluster and
    numbered from the total of the ranges before, so that a tenant with most
    of the files is spread over many tasks.
    """
    file = Window.partitionBy("file_id").orderBy("page_index")
    own = materialize(pages.select("file_id", "page_index", F.row_number().over(file).alias("place")), "page-places")
    sizes = own.groupBy("file_id").agg(F.max("place").cast("long").alias("pages"))
    order = ["tenant_id", "uploaded_at", "file_id"]
    sized = files.select(*order).join(sizes, "file_id").repartitionByRange(*order)
    # Written, so that a file stays in its range even if a task runs again.
    ranged = materialize(sized.withColumn("range", F.spark_partition_id()), "file-ranges")
    earlier = Window.partitionBy("tenant_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("tenant_id", "range").agg(F.sum("pages").alias("pages"))
    before = totals.select("tenant_id", "range", F.coalesce(F.sum("pages").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("tenant_id", "range").orderBy("uploaded_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("within", F.coalesce(F.sum("pages").over(inside), F.lit(0))).join(before, ["tenant_id", "range"])
    number = F.col("before") + F.col("within") + F.col("place")
    numbered = own.join(placed, "file_id").withColumn("number", number)
    return numbered.select("tenant_id", "number", "file_id", "page_index", F.format_string("%s-%08d", "tenant_id", "number").alias("label"))
