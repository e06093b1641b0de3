"""Recurring loads of growing sources into named catalog tables.

A table is its own state: each turn adds the source rows whose key lies above the largest key
that the table holds. New tables get one partition per turn, which joins the catalog once its
files are complete. A turn that stopped at any point before has changed nothing and is simply
repeated. Tables that exist without such partitions are appended to, which is as safe as the
commit of their format.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators.columns import keys_after
from shoreline.plans.ingest import BATCH_COLUMN, key_bounds
from shoreline.sources.catalog import add_batch, create_batched, ensure_namespace, is_batched, read_table, table_name, table_sink


def load_new_rows(source: DataFrame, key: str, table: str, namespace: str = "raw", location: str | None = None) -> int:
    """Add the rows above the table's largest key, creating the table when it is absent.

    Returns their number; NULL keys are refused. The keys are read first, so that rows that
    arrive during the load wait for the next turn.
    """
    spark = source.sparkSession
    ensure_namespace(spark, namespace)
    exists = spark.catalog.tableExists(table_name(table, namespace))
    mark = read_table(spark, table, namespace).agg(F.max(key)).first()[0] if exists else None
    fresh = source if mark is None else source.where((F.col(key) > F.lit(mark)) | F.col(key).isNull())
    bounds = key_bounds(fresh, key)
    if bounds.keyed_rows < bounds.rows:
        raise ValueError(f"{bounds.rows - bounds.keyed_rows} source rows have a NULL {key!r}")
    if not exists:
        create_batched(source, table, namespace, BATCH_COLUMN, location)
    if bounds.rows:
        rows = keys_after(source, key, mark, bounds.high)
        if is_batched(spark, table, namespace, BATCH_COLUMN):
            add_batch(rows, table, namespace, BATCH_COLUMN)
        else:
            table_sink(rows, table, "append", namespace, location=location)
    return bounds.rows


def landed_counts(spark: SparkSession, tables: list[str], key: str, namespace: str = "raw") -> DataFrame:
    """Rows, distinct keys and largest key of each landed table."""
    counts = [
        read_table(spark, table, namespace).agg(
            F.count(F.lit(1)).alias("landed_rows"), F.count_distinct(key).alias("distinct_ids"), F.max(key).alias("max_id")
        ).select(F.lit(f"{namespace}.{table}").alias("table_name"), "landed_rows", "distinct_ids", "max_id")
        for table in tables
    ]
    out = counts[0]
    for rows in counts[1:]:
        out = out.union(rows)
    return out


def repeat(load: Callable[[], dict], seconds: float | None) -> dict:
    """Run ``load`` once, or again and again with its starts ``seconds`` apart."""
    while True:
        begun = time.monotonic()
        result = load()
        if seconds is None:
            return result
        time.sleep(max(0.0, begun + seconds - time.monotonic()))
