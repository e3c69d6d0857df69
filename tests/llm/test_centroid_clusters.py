"""Integer k-means against a version that computes every distance."""

from __future__ import annotations

import hashlib

import numpy as np

from quire.llm.centroid_clusters import clustered_vectors, nearest, shortened

FIELDS = "vec_id long, embedding array<float>, label int, cluster int, distance string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain(rows: list[tuple], clusters: int, rounds: int, size: int) -> list[tuple]:
    sound = lambda v: v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)
    kept = [(r[0], [int(np.floor(256 * float(np.float32(x)))) for x in r[1]]) for r in rows if sound(r[1])]
    kept.sort(key=lambda r: (sha256(f"2:{'' if r[0] is None else r[0]}"), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        owners = [k for _, k in assign()]
        for k in set(owners):
            own = [v for (_, v), owner in zip(kept, owners) if owner == k]
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    final = assign()
    inertia = [sum(d for d, k in final if k == c) for c in range(len(centroids))]
    return [(i, k, d, inertia[k], sum(inertia), sha256(",".join(map(str, centroids[k])))) for (i, _), (d, k) in zip(kept, final)]


def test_clusters_match_all_distances(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((5, 16))
    vectors = (centres[draw.integers(0, 5, 300)] + draw.standard_normal((300, 16)) * 0.4).round(3).tolist()
    odd = [None, [], [0.0] * 15, [None] + [0.5] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [0.0] * 16, [-0.001] * 16]
    rows = [(i, v, 1, 9, "clash") for i, v in enumerate(vectors + vectors[:40] + odd)] + [(None, vectors[5], None, None, None), (3, vectors[9], 1, 1, "")]
    for clusters in (12, 1000):
        found = clustered_vectors(spark.createDataFrame(rows, FIELDS).repartition(3), clusters, 3, 16)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(rows, clusters, 3, 16), key=str)


def test_table_without_sound_vectors(spark):
    assert clustered_vectors(spark.createDataFrame([(1, None, 1, 1, "")], FIELDS)).count() == 0
    assert clustered_vectors(spark.createDataFrame([], FIELDS)).count() == 0


def test_bound_never_rules_out_the_nearest():
    """Ties and large components, with axes that fit the vectors badly."""
    draw = np.random.default_rng(8)
    axes = np.linalg.qr(draw.standard_normal((64, 64)))[0]
    for largest in (1, 2, 1 << 24):
        values, centroids = draw.integers(-largest, largest + 1, (500, 64)), draw.integers(-largest, largest + 1, (40, 64))
        centroids[20:] = centroids[:20]
        distances = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        best, distance = nearest(values, shortened(values.astype(float), axes), centroids, axes)
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
