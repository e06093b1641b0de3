"""Keep a landed copy equal to a source that logs its changes, updates and deletes included.

The copy is divided into buckets by a hash of the customer's id. A run reads and writes only
the buckets that its changes fall into, in a new folder, and then appends a commit record with
the largest change id applied and the folder of every bucket. Readers go by the newest record,
so they see the old copy or the new one, never a mix; a run that stopped half-way leaves a
folder that no record names, and is repeated from the same mark. Replaced files stay until
storage rules expire them.

Choose the number of buckets so that one fits a few tasks: a run with fewer changes than
buckets leaves most of the copy alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.operators.changes import apply_changes
from shoreline.operators.columns import keys_after
from shoreline.plans.ingest import Commit, CommitLog, empty_table
from shoreline.sources import storage

BUCKETS = 64
BUCKET_COLUMN = "key_bucket"
#: Entry of a record's buckets that holds their number.
_COUNT = "count"


def key_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(count)).cast("int")


def _last(spark: SparkSession, state_path: str) -> Commit:
    last = CommitLog(spark, state_path).last()
    if last is None:
        raise ValueError(f"no copy is recorded in {state_path}")
    return last


def _read(spark: SparkSession, target: str, commit: Commit, buckets: list[int] | None = None) -> DataFrame:
    """The given buckets of the recorded copy, or all; a bucket without rows has no folder."""
    chosen = [b for b in commit.buckets if b != _COUNT] if buckets is None else [str(b) for b in buckets]
    folders = [f"{target}/{commit.buckets[b]}/{BUCKET_COLUMN}={b}" for b in chosen if b in commit.buckets]
    empty = empty_table(spark, commit.schema)
    return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


def merged_copy(spark: SparkSession, target: str, state_path: str) -> DataFrame:
    """The newest complete copy."""
    return _read(spark, target, _last(spark, state_path))


def _publish(rows: DataFrame, target: str, state_path: str, batch: int, mark: int | None, kept: dict[str, str]) -> None:
    """Write ``rows`` by bucket into a new folder, and record them beside the ``kept`` buckets."""
    spark = rows.sparkSession
    folder = f"merge-{batch:012d}-{uuid.uuid4().hex[:8]}"
    seen = Observation(folder)
    # The rebalance gives each bucket few files and splits a large one among tasks.
    divided = rows.withColumn(BUCKET_COLUMN, key_bucket(int(kept[_COUNT]))).hint("rebalance", BUCKET_COLUMN)
    divided.observe(seen, F.count(F.lit(1)).alias("rows")).write.partitionBy(BUCKET_COLUMN).parquet(f"{target}/{folder}")
    names = storage.list_names(spark, f"{target}/{folder}")
    written = {name.split("=")[1]: folder for name in names if name.startswith(f"{BUCKET_COLUMN}=")}
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields])
    CommitLog(spark, state_path).append(Commit(batch, mark, int(seen.get["rows"]), nullable.json(), buckets=kept | written))


def start_copy(profiles: DataFrame, target: str, state_path: str, buckets: int = BUCKETS) -> None:
    """Record ``profiles`` as the copy that no change has been applied to."""
    last = CommitLog(profiles.sparkSession, state_path).last()
    _publish(profiles, target, state_path, 1 if last is None else last.batch + 1, None, {_COUNT: str(buckets)})


def merge_changes(changes: DataFrame, target: str, state_path: str) -> bool:
    """Apply the changes above the stored mark; without any, nothing is written.

    Only the buckets of changed customers are read and written anew.
    """
    spark = changes.sparkSession
    last = _last(spark, state_path)
    count = int(last.buckets[_COUNT])
    fresh = keys_after(changes, "change_id", last.mark)
    # At most one row per bucket.
    touched = fresh.groupBy(key_bucket(count).alias("bucket")).agg(F.max("change_id").alias("high")).collect()
    if not touched:
        return False
    high, buckets = max(r["high"] for r in touched), [r["bucket"] for r in touched]
    fresh = keys_after(changes, "change_id", last.mark, high).where(key_bucket(count).isin(buckets))
    kept = {b: folder for b, folder in last.buckets.items() if b == _COUNT or int(b) not in buckets}
    _publish(apply_changes(_read(spark, target, last, buckets), fresh), target, state_path, last.batch + 1, int(high), kept)
    return True
