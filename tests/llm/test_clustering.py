"""Clusters against a plain computation that compares every vector in every round."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shoreline.llm.clustering import centroid_clusters, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string, id string"


def clustered_directly(rows, clusters, rounds, dimensions):
    kept = []
    for vec_id, parts in rows:
        if parts is not None and len(parts) == dimensions and all(p is not None and math.isfinite(p) for p in parts):
            kept.append((vec_id, [math.floor(256 * float(np.float32(p))) for p in parts]))
    named = [(hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None]
    centroids = [v for _, v in sorted(named)[:clusters]]

    def assign():
        out = []
        for _, v in kept:
            squares = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((squares.index(min(squares)), min(squares)))
        return out

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            own = [v for (_, v), (c, _) in zip(kept, found) if c == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = sum(d for _, d in found)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(
        [(i, c, d, sum(e for k, e in found if k == c), inertia, names[c]) for (i, _), (c, d) in zip(kept, found)], key=str)


@pytest.mark.parametrize("seed, clusters, scale", [(1, 7, 1.0), (2, 1, 0.1), (3, 60, 100.0), (4, 5, 0.01)])
def test_same_as_comparing_everything(spark, seed, clusters, scale):
    rng = np.random.default_rng(seed)
    parts = (rng.normal(size=(400, 6)) * scale).astype(np.float32).tolist()
    parts[50:90] = [parts[0]] * 40
    rows = list(enumerate(parts))
    rows += [rows[3], (None, parts[5]), (900, None), (901, []), (902, parts[1][:5]), (903, [None] * 6),
             (904, [math.nan] * 6), (905, [math.inf] + [0.0] * 5), (906, [0.0] * 6)]
    frame = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, centroid_clusters(frame, clusters, dimensions=6).collect()), key=str)
    assert got == clustered_directly(rows, clusters, 5, 6)


def test_large_components_stay_exact(spark):
    vectors = np.array([[1 << 25, -(1 << 25)], [(1 << 25) - 1, 3]])
    assert squared_distances(vectors, vectors)[0, 1] == 1 + ((1 << 25) + 3) ** 2
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).collect() == []
    assert centroid_clusters(spark.createDataFrame([(1, [2.0**18, 0.0], "x", "")], SCHEMA), dimensions=2).collect() == []
