"""Intermediate tables of a job, and the components of a graph held in such tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.session import run_folder
from shoreline.sources.storage import delete_own


class RunTables:
    """Parquet tables of one run in a new folder under the cluster's shared folder.

    A stored table ends the lineage of its rows: a lost executor costs no recomputation of
    earlier steps, and later steps read the same rows even where a plan is not repeatable.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.count = 0
        self.latest: dict[str, str] = {}

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}-{name}"
        rows.write.parquet(path)
        self.latest[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows``, then remove this run's earlier table of that name, which nothing reads any more."""
        earlier = self.latest[name]
        stored = self.store(rows, name)
        delete_own(self.spark, earlier)
        return stored


def connected_components(edges: DataFrame, tables: RunTables) -> DataFrame:
    """Every node that has an edge (columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node``, ``root``. Each turn links the larger neighbours of a node, then the
    smaller ones, to the smallest neighbour, until every component is a star around its
    smallest node. All steps are joins and grouped minima over the edge list, so a node with
    very many edges is never gathered in one place.
    """
    ordered = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = tables.store(ordered.where("node <> root").distinct(), "edges")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars
        seen = state
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        small = small.where("node <> root").union(lowest)
        stars = tables.store(small.distinct(), "edges")
