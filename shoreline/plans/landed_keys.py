"""Loads that go by a stored record of the landed keys, not by the largest one.

A load by mark loses rows that their source commits late, with a key below the mark, and cannot
tell whether a key is there twice. Here every batch also stores which keys it landed, as bitmaps of
32,768 consecutive keys each. A run turns the source's keys into such bitmaps too. Only where
these hold more keys than have landed are rows looked at, so neither the landed data nor a
list of its keys is read.

The bitmaps of a batch are written before its commit record and count from then on, like its rows:
a run that stopped half-way is repeated and replaces both. Keys are serial integers, so
bitmaps are well filled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoreline.plans.ingest import BATCH_COLUMN, Commit, CommitLog, PathSink, check_key, joined_schema
from shoreline.sources import storage
from shoreline.sources.files import parquet_append


def key_bitmaps(rows: DataFrame, key: str) -> DataFrame:
    """``bucket`` and ``bits`` of the keys in ``rows``; at most one bitmap per bucket leaves a task."""
    number = F.col(key).cast("long")
    return rows.where(number.isNotNull()).groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))


def _holds(bits: str, key: str) -> Column:
    """Whether the bitmap ``bits`` has the bit of ``key``; a NULL bitmap holds none."""
    position = F.bitmap_bit_position(F.col(key).cast("long"))
    byte = F.conv(F.hex(F.substring(F.col(bits), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


class LandedKeys:
    """The bitmaps of all committed batches, in a folder beside the commit log."""

    def __init__(self, spark: SparkSession, state_path: str):
        self.spark, self.path = spark, f"{state_path.rstrip('/')}-keys"

    def record(self, rows: DataFrame, key: str, batch: int) -> None:
        PathSink(self.path).write(key_bitmaps(rows, key), batch, full=False)

    def bitmaps(self, last: Commit | None) -> DataFrame:
        """One bitmap per bucket that has landed keys."""
        if last is None or not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], "bucket long, bits binary")
        stored = self.spark.read.schema(f"bucket long, bits binary, {BATCH_COLUMN} long").parquet(self.path)
        return stored.where(F.col(BATCH_COLUMN) <= last.batch).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def unlanded_rows(source: DataFrame, key: str, landed: DataFrame) -> DataFrame:
    """The source rows whose key is in none of the ``landed`` bitmaps."""
    seen = key_bitmaps(source, key).select("bucket", "bits", F.lit(None).cast("binary").alias("landed"))
    both = seen.union(landed.select("bucket", "bits", F.col("bits").alias("landed"))).groupBy("bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("all_keys"), F.first("landed", ignorenulls=True).alias("landed"))
    grown = both.where("landed is null or all_keys > bitmap_count(landed)").select(F.col("bucket").alias("grown_bucket"), "landed")
    joined = source.join(grown, F.bitmap_bucket_number(F.col(key).cast("long")) == F.col("grown_bucket"))
    return joined.where(~_holds("landed", key)).select(source.columns)


def late_commit_ingest(source: DataFrame, key: str, target: str, state_path: str) -> int:
    """Land every source row whose key has not landed yet, however small the key is.

    Returns the number of rows landed. Earlier batches are neither read nor written; without
    new rows nothing is written at all. NULL keys are refused. The source's keys are unique;
    readers use ``committed_read``. All batches of the dataset must come through this job.
    """
    spark = source.sparkSession
    check_key(source, key)
    _refuse_null_keys(source, key)
    landed = LandedKeys(spark, state_path).bitmaps(CommitLog(spark, state_path).last())
    fresh = unlanded_rows(source, key, landed)
    return 0 if fresh.isEmpty() else _land(fresh, source, key, target, state_path)


def _refuse_null_keys(rows: DataFrame, key: str) -> None:
    if not rows.where(F.col(key).isNull()).isEmpty():
        raise ValueError(f"there are rows with a NULL {key!r}")


def _land(fresh: DataFrame, source: DataFrame, key: str, target: str, state_path: str) -> int:
    spark = source.sparkSession
    log = CommitLog(spark, state_path)
    last = log.last()
    batch = 1 if last is None else last.batch + 1
    seen = Observation(f"land-{uuid.uuid4().hex[:8]}")
    measures = [F.count(F.lit(1)).alias("rows"), F.max(key).alias("high")]
    PathSink(target).write(fresh.observe(seen, *measures), batch, full=False)
    written = spark.read.schema(source.schema).parquet(f"{target}/{BATCH_COLUMN}={batch}")
    LandedKeys(spark, state_path).record(written, key, batch)
    high = max(int(seen.get["high"]), last.mark if last and last.mark is not None else int(seen.get["high"]))
    log.append(Commit(batch, high, int(seen.get["rows"]), joined_schema(last.schema if last else None, source), last.first if last else 0))
    return int(seen.get["rows"])


@dataclass(frozen=True)
class KeyedAppend:
    """What an append did: rows added, and the keys in conflict with their number of batch rows."""

    rows: int
    conflicts: DataFrame


def key_checked_append(batch: DataFrame, key: str, target: str, state_path: str, set_aside: str) -> KeyedAppend:
    """Append the rows of ``batch`` whose key is new and there once; keep the others apart.

    A key conflicts if it has landed or several batch rows have it. All rows of such a key go
    to a folder of their own below ``set_aside``, named for the landed batch that they missed.
    ``conflicts`` has ``key``, ``batch_rows`` and ``already_landed``. NULL keys are refused.
    A run that stopped half-way can be repeated: its rows become visible with the commit
    record only. After that a repeated run finds all its keys landed.
    """
    spark = batch.sparkSession
    check_key(batch, key)
    _refuse_null_keys(batch, key)
    last = CommitLog(spark, state_path).last()
    landed = LandedKeys(spark, state_path).bitmaps(last).select(F.col("bucket").alias("landed_bucket"), F.col("bits").alias("landed_bits"))
    counts = batch.groupBy(key).agg(F.count("*").alias("batch_rows"))
    counts = counts.join(landed, F.bitmap_bucket_number(F.col(key).cast("long")) == F.col("landed_bucket"), "left")
    conflicts = counts.select(key, "batch_rows", _holds("landed_bits", key).alias("already_landed")).where("already_landed or batch_rows > 1")
    folder = f"{set_aside}/before-{0 if last is None else last.batch + 1}-{uuid.uuid4().hex[:8]}"
    # Kept before the append, which changes what has landed.
    parquet_append(conflicts, f"{folder}/keys")
    conflicts = spark.read.schema(conflicts.schema).parquet(f"{folder}/keys")
    parquet_append(batch.join(conflicts.select(key), key, "left_semi"), f"{folder}/rows")
    fresh = batch.join(conflicts.select(key), key, "left_anti").select(batch.columns)
    return KeyedAppend(0 if fresh.isEmpty() else _land(fresh, batch, key, target, state_path), conflicts)
