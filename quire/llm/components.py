"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie every node's larger (or smaller) neighbours to the smallest node it knows."""
    ways = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if both_ways:
        ways = ways.unionByName(ways.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = ways.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    tied = ways.join(least, "u")
    if both_ways:
        tied = tied.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return tied.where("a <> b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that itself hangs on none."""
    ends = edges.select(F.col("a").alias("u"), F.lit(1).alias("low"), F.lit(0).alias("high"))
    ends = ends.unionByName(edges.select(F.col("b").alias("u"), F.lit(0).alias("low"), F.lit(1).alias("high")))
    sums = ends.groupBy("u").agg(F.sum("low").alias("low"), F.max("high").alias("high"))
    return sums.where("low > 1 or (low > 0 and high > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of edges (a, b).

    Alternates large-star and small-star steps (Kiveris et al. 2014), which
    never add edges, until each node is tied to its root alone. Each round is
    written to the checkpoint folder, so the lineage stays short. Components
    of any size are handled by joins. Nodes without an edge don't appear.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.distinct(), "edges")
    while not _are_stars(edges):
        edges = materialize(_stars(_stars(edges, True), False), "edges")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
