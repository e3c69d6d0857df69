"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one, where a cosine of c is a distance of
sqrt(2 - 2c). Several hash tables each cut random projections into steps of
equal width; close vectors share a bucket of at least one table almost
surely. Inside a bucket all cosines are computed in double precision. Equal
vectors are hashed once, and a bucket of any size is dealt to tasks in
blocks; only counts and one edge per vector leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import components
from .textarrays import complete_groups, mix

#: With these, two vectors at a cosine of 0.98 miss each other in all tables about once in 100,000 pairs.
TABLES, PROJECTIONS, WIDTH = 20, 10, 2.0

#: Vectors compared with each other in one block.
BLOCK = 1024


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH) -> np.ndarray:
    """A 64-bit bucket key for each vector (row) and table (column)."""
    random = np.random.default_rng(7)
    lines = random.standard_normal((vectors.shape[1], tables * projections))
    shifts = random.uniform(0, width, tables * projections)
    steps = np.floor((vectors @ lines + shifts) / width).astype(np.int64).view(np.uint64).reshape(len(vectors), tables, projections)
    keys = np.broadcast_to(np.arange(tables, dtype=np.uint64), steps.shape[:2])
    for k in range(projections):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
    return keys


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().astype(kind).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column("vector")])
        keys: list[list[int]] = [[]] * len(sizes)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = _matrix(batch.column("vector").take(pa.array(rows)), np.float64)
            for row, own in zip(rows, bucket_keys(_unit(vectors)).view(np.int64).tolist()):
                keys[row] = own
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])


def _links(least: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches, ["bucket", "low", "high"]):
            ids, copies, own = (group.column(c).to_numpy() for c in ("node", "copies", "block"))
            table, low, high = (group.column(c)[0].as_py() for c in ("table", "low", "high"))
            vectors, keys = _unit(_matrix(group.column("vector"), np.float64)), _matrix(group.column("keys"), np.int64)
            near = vectors @ vectors.T >= least
            np.fill_diagonal(near, False)
            if low != high:
                near &= own[:, None] != own[None, :]
            # A pair counts in the first table in which it meets.
            for earlier in range(table):
                near &= keys[:, None, earlier] != keys[None, :, earlier]
            if not near.any():
                continue
            root = np.arange(len(ids))
            while True:
                lower = np.minimum(root, np.where(near, root[None, :], len(ids)).min(axis=1))
                lower = lower[lower]
                if (lower == root).all():
                    break
                root = lower
            linked = near.any(axis=1)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(ids[linked]), "links": pa.array((near @ copies)[linked], pa.int64()), "to": pa.array(ids[root][linked]),
            })

    return count


def linked_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of (vec_id, embedding, label).

    Rows are linked when their labels are equal and their cosine is at least
    ``least``. A null label, and a vector that is null, empty, zero or holds
    nulls, NaN or infinities, link with nothing: no links, its own component,
    kept. So does a row without vec_id, whose component is null. Vectors of
    different sizes are never linked.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, vector).alias("vector"))
    rows = rows.withColumn("same", F.when(F.col("vector").isNotNull(), F.sha2(F.to_binary(F.to_json(F.struct("label", "vector")), F.lit("utf-8")), 256)))
    rows = materialize(rows, "vectors")
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    fields = "same string, node long, copies long, label int, vector array<double>, keys array<long>"
    hashed = materialize(distinct.withColumn("label", F.col("label").cast("int")).mapInArrow(_hashed, fields), "hashed-vectors")
    met = hashed.select("*", F.posexplode("keys").alias("table", "key")).withColumn("bucket", F.xxhash64("label", F.size("vector"), "key"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = met.join(sizes, "bucket").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    fields = ["bucket", "low", "high", "table", "block", "node", "copies", "vector", "keys"]
    dealt = met.select(*fields).repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    found = materialize(dealt.mapInArrow(_links(least), "node long, links long, to long"), "vector-links")
    roots = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = hashed.select("same", "node", "copies").join(links, "node", "left").join(roots, "node", "left")
    nodes = nodes.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    joined = rows.select("vec_id", "same").join(nodes, "same", "left")
    component = F.coalesce("root", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
