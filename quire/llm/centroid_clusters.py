"""Exact k-means over integer vectors, with most centroids ruled out by a short rotated form.

Vectors are turned into integers, so sums and distances don't depend on how
the rows are dealt out. A rotation along the principal components packs most
of a vector's length into a few leading coordinates; these are stored with the
norm of the rest. For a vector and a centroid, the squared distance of the
leading coordinates plus the squared difference of the two norms is never more
than their true distance. Centroids that this bound can't rule out are
compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Leading coordinates that are stored.
LEADING = 12

#: The bound is lowered by this share of the vectors' squared lengths, far more than rounding can add to it.
SLACK = 1e-9

#: Components beyond this would give squared distances or products over 64 bits.
LARGEST = 1 << 25

#: Vectors compared at once.
STEP = 4096


def _matrix(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind).reshape(len(column), width)


def integer_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and vector, floor(scale * x) for each component x, of the rows that hold a sound vector of this size."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < LARGEST))
    return embeddings.where((F.size("embedding") == size) & F.coalesce(sound, F.lit(False))).select("vec_id", x.alias("vector"))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The principal components, strongest first, as columns, from the products of all vectors' components."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums, count = np.zeros((size, size)), np.zeros(size), 0
        for batch in batches:
            values = _matrix(batch.column("vector"), size, np.float64)
            total, sums, count = total + values.T @ values, sums + values.sum(axis=0), count + len(values)
        if count:
            places = np.arange(size * size + size + 1)
            yield pa.RecordBatch.from_pydict({"place": pa.array(places), "value": pa.array(np.concatenate([total.ravel(), sums, [count]]))})

    added = vectors.select("vector").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in added.orderBy("place").collect()])
    if not len(values):
        return np.eye(size)
    mean = values[-size - 1 : -1] / values[-1]
    spread = values[: size * size].reshape(size, size) / values[-1] - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1]


def shortened(values: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """LEADING rotated coordinates of each vector, then the norm of the remaining ones."""
    turned = values @ axes
    return np.column_stack([turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))])


def _shortened(axes: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = shortened(_matrix(batch.column("vector"), len(axes), np.float64), axes)
            offsets = np.arange(len(short) + 1, dtype=np.int32) * short.shape[1]
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(short.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=["vec_id", "vector", "short"])

    return rows


def nearest(values: np.ndarray, short: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    centres = shortened(centroids.astype(np.float64), axes)
    lengths = (short**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    bound = lengths - 2 * short @ centres.T - SLACK * (lengths + 1)
    rows = np.arange(len(values))

    def distance(row: np.ndarray, centre: np.ndarray) -> np.ndarray:
        apart = values[row] - centroids[centre]
        return np.einsum("ij,ij->i", apart, apart)

    # The exact distance to the likeliest centroid rules out all whose bound lies above it.
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    likely = bound.argmin(axis=1)
    exact[rows, likely] = distance(rows, likely)
    left = bound <= exact[rows, likely][:, None]
    left[rows, likely] = False
    row, centre = np.nonzero(left)
    exact[row, centre] = distance(row, centre)
    best = exact.argmin(axis=1)
    return best, exact[rows, best]


def _in_steps(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            part = batch.slice(start, STEP)
            values, short = _matrix(part.column("vector"), len(axes)), _matrix(part.column("short"), LEADING + 1, np.float64)
            yield part, values, *nearest(values, short, centroids, axes)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged and rounded down; a centroid without vectors stays."""
    size = len(axes)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python's integers can't overflow, whatever the number of vectors.
        total = np.zeros((len(centroids), size + 1), dtype=object)
        for _, values, best, _ in _in_steps(batches, centroids, axes):
            for k in np.unique(best):
                own = values[best == k]
                total[k] += np.append(own.sum(axis=0), len(own)).astype(object)
        if total[:, size].any():
            cells = [(k, i, str(total[k, i])) for k in np.flatnonzero(total[:, size]) for i in range(size + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*cells)], names=["cluster", "place", "value"])

    parts = vectors.mapInArrow(sums, "cluster long, place long, value string")
    added = parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    total = {(r["cluster"], r["place"]): int(r["value"]) for r in added}
    return np.array([[total[k, i] // total[k, size] if (k, size) in total else int(old[i]) for i in range(size)] for k, old in enumerate(centroids)])


def clustered_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster, squared distance, inertias and a checksum of the final centroid for every sound vector.

    Left out are vectors that are null, have another size, or hold components
    that are null, NaN, infinite or, scaled, of 2**25 or more. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id`` (a
    null id counts as empty, equal ids go by their vectors); where there are
    fewer vectors than clusters, each starts one. Equal vectors always share a
    cluster. A table without sound vectors gives no rows. Further columns are
    ignored.
    """
    spark = embeddings.sparkSession
    kept = integer_vectors(embeddings, size, scale)
    axes = principal_axes(kept, size)
    vectors = materialize(kept.mapInArrow(_shortened(axes), "vec_id long, vector array<long>, short array<double>"), "rotated-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, best, distance in _in_steps(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = materialize(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    named = [(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())]
    # One row a cluster, so both tables can be sent to every task.
    checksums = spark.createDataFrame(named, "cluster int, centroid string").select("cluster", F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    per_cluster = inertia.join(F.broadcast(checksums), "cluster").crossJoin(F.broadcast(total))
    return assigned.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
