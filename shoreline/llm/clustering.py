"""Centroid clustering with heap-ordered bounds, exact in integers.

Vectors are kept in blocks. In each block every cluster has a heap of its vectors, ordered by
how far the second nearest centroid lay behind the nearest one when the vector was last
compared with all of them. A moving centroid cannot close that gap faster than the drift
that its cluster has gathered since, so a round pops only the vectors whose gap has run out
and compares those alone with all centroids again. The result is that of comparing every
vector in every round.

A round passes over the blocks without a shuffle: only the sums of vectors that changed their
cluster, a fixed number of values per block, are aggregated for the new centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.tables import RunTables
from shoreline.session import load_table

#: Steps per unit; a component x becomes the integer floor(STEPS * x).
STEPS = 256
#: Squared distances of larger components would not fit into 64 bits.
LARGEST_COMPONENT = 1 << 18
#: Sums of 64 squares of integers below this are exact as floating-point numbers.
_EXACT_FLOAT = 1 << 22
#: Far above the rounding error of a distance, far below any distance that matters.
_ROUNDING = 1e-3

_BLOCKS = "ids array<long>, vectors binary, members array<int>, gaps array<double>, heap_sizes array<int>, moved array<long>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors (rows) to all centroids (columns)."""
    peak = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if peak < _EXACT_FLOAT else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] + (c * c).sum(1) - 2 * (v @ c.T)).astype(np.int64)


class Heaps:
    """The vectors of one block by cluster, those whose gap runs out first on top."""

    def __init__(self, members: np.ndarray, gaps: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes)
        self.heaps = [list(zip(gaps[e - n : e].tolist(), members[e - n : e].tolist())) for e, n in zip(ends, sizes)]

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors whose gap the drift of their cluster may have closed, and that cluster."""
        members, clusters = [], []
        for cluster, (heap, gone) in enumerate(zip(self.heaps, drift.tolist())):
            while heap and heap[0][0] <= gone + _ROUNDING:
                members.append(heappop(heap)[1])
                clusters.append(cluster)
        return np.array(members, np.int64), np.array(clusters, np.int64)

    def push(self, members: np.ndarray, clusters: np.ndarray, gaps: np.ndarray) -> None:
        for member, cluster, gap in zip(members.tolist(), clusters.tolist(), gaps.tolist()):
            heappush(self.heaps[cluster], (gap, member))

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = [entry for heap in self.heaps for entry in heap]
        return (np.array([m for _, m in entries], np.int32), np.array([g for g, _ in entries], np.float64),
                np.array([len(heap) for heap in self.heaps], np.int32))


def _rescan(vectors, members, clusters, centroids, drift) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first among equals) and gap of some vectors, and what that moves.

    ``moved`` holds, per cluster, the count and the component sums of the vectors it won,
    less those it lost.
    """
    chosen = vectors[members]
    squares = squared_distances(chosen, centroids)
    nearest = squares.argmin(1)
    two = np.sqrt(np.partition(squares, 1, 1)[:, :2]) if len(centroids) > 1 else np.array([[0.0, np.inf]])
    gaps = two[:, 1] - two[:, 0] + drift[nearest]
    moved = np.zeros((len(centroids), 1 + vectors.shape[1]), np.int64)
    changed = nearest != clusters
    values = np.column_stack([np.ones(changed.sum(), np.int64), chosen[changed]])
    np.add.at(moved, nearest[changed], values)
    known = clusters[changed] >= 0
    np.subtract.at(moved, clusters[changed][known], values[known])
    return nearest, gaps, moved


def _block(ids, vectors: np.ndarray, heaps: Heaps, moved: np.ndarray) -> pa.RecordBatch:
    members, gaps, sizes = heaps.columns()
    small = np.int16 if np.abs(vectors).max(initial=0) < 1 << 15 else np.int32
    values = [ids, vectors.astype(small).tobytes(), members, gaps, sizes, moved.ravel()]
    kinds = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
    names = ["ids", "vectors", "members", "gaps", "heap_sizes", "moved"]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


def _stored_vectors(block: dict, dimensions: int) -> np.ndarray:
    width = len(block["vectors"]) // (len(block["ids"]) * dimensions)
    return np.frombuffer(block["vectors"], f"i{width}").astype(np.int64).reshape(-1, dimensions)


def _first_blocks(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
                members = np.arange(len(values))
                nearest, gaps, moved = _rescan(values, members, np.full(len(values), -1), centroids, np.zeros(len(centroids)))
                heaps = Heaps(members[:0], gaps[:0], np.zeros(len(centroids), np.int64))
                for cluster, heap in enumerate(heaps.heaps):
                    own = nearest == cluster
                    heap.extend(zip(gaps[own].tolist(), members[own].tolist()))
                    heapify(heap)
                yield _block(batch.column(0), values, heaps, moved)

    return vectors.mapInArrow(read, _BLOCKS)


def _next_blocks(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                vectors = _stored_vectors(block, centroids.shape[1])
                heaps = Heaps(*(np.array(block[name]) for name in ("members", "gaps", "heap_sizes")))
                members, clusters = heaps.pop_expired(drift)
                nearest, gaps, moved = _rescan(vectors, members, clusters, centroids, drift)
                heaps.push(members, nearest, gaps)
                yield _block(block["ids"], vectors, heaps, moved)

    return blocks.mapInArrow(read, _BLOCKS)


def _assignments(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                vectors = _stored_vectors(block, centroids.shape[1])
                cluster = np.empty(len(vectors), np.int32)
                cluster[block["members"]] = np.repeat(np.arange(len(centroids)), block["heap_sizes"])
                distance = ((vectors - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["ids"], pa.int64()), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return blocks.select("ids", "vectors", "members", "heap_sizes").mapInArrow(read, "id long, cluster int, distance long")


def _add_moved(totals: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Counts and sums per cluster after a round; clusters times components rows reach the driver."""
    slots = blocks.select(F.posexplode("moved").alias("slot", "value")).where("value <> 0")
    for slot, value in slots.groupBy("slot").agg(F.sum("value")).collect():
        totals.flat[slot] += value
    return totals


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``id`` and integer ``vector`` of the rows with exactly ``dimensions`` usable components."""
    parts = F.col("embedding").cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < LARGEST_COMPONENT) & ~F.isnan(x))
    rows = vectors.where((F.size("embedding") == dimensions) & usable)
    return rows.select(F.col("vec_id").cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x * STEPS)).alias("vector"))


def centroid_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """Assign each vector (``vec_id``, ``embedding``) to the nearest of ``clusters`` centroids.

    Every component x counts as the integer floor(256 * x). Centroids start as the vectors
    whose ``<seed>:<vec_id>`` has the smallest SHA-256; each round assigns all vectors (ties go
    to the smaller number) and moves every non-empty centroid to the floor of its vectors'
    mean. A last assignment follows. Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``, the digest of the centroid's
    comma-joined components.

    Vectors of another length, with a component that is NULL, not finite, or 2**18 or more in
    size, are left out. Rows without a vec_id are assigned but never start a centroid; repeated
    rows count each time. With fewer vectors than clusters every vector starts one. Other
    columns are not read; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    tables = RunTables(spark, "clusters")
    usable = whole_vectors(vectors, dimensions)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.where("id is not null").orderBy(rank, "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row[0] for row in first], np.int64)

    blocks = tables.store(_first_blocks(usable, centroids), "blocks")
    totals = np.zeros((len(centroids), 1 + dimensions), np.int64)
    drift = np.zeros(len(centroids))
    for _ in range(rounds):
        totals = _add_moved(totals, blocks)
        filled = totals[:, 0] > 0
        before, centroids = centroids, centroids.copy()
        centroids[filled] = totals[filled, 1:] // totals[filled, :1]
        steps = np.sqrt(((centroids - before) ** 2).sum(1))
        others = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
        drift = drift + steps + others
        blocks = tables.replace("blocks", _next_blocks(blocks, centroids, drift))

    found = tables.store(_assignments(blocks, centroids), "assignments")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame(
        [(i, sums[i], sum(sums.values()), names[i]) for i in sorted(sums)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table in 40 clusters."""
    return centroid_clusters(load_table(spark, tables_dir, "embeddings"))
