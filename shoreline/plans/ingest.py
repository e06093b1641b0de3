"""Snapshot and incremental ingest that land every source row exactly once.

Incremental state is an append-only commit log beside (never inside) the dataset: one
small JSON record per committed batch, published by an atomic rename, in folders of a
thousand batches so that finding the latest never lists the whole history. A run

1. reads the last commit ``(batch n, mark low)``; a mark that is not an integer stops
   the run here, before the source is touched;
2. reads the rows with ``key > low`` (pushed down to the source) once and writes them as
   partition ``ingest_batch=n+1`` alone, measuring their count, NULL keys and largest
   key during the write, so a rerun after a crash replaces its own partition;
3. appends ``(n+1, largest key, rows)`` to the log only after the write succeeded.

A full load over an existing dataset replaces it, so it probes the source first and reads
only up to the largest key the probe saw. Readers keep ``ingest_batch <=`` the last committed
batch, so a batch written but not committed stays invisible. Updates and deletes at the
source are not captured, and a row that commits late with a key below the mark is missed;
one writer per dataset is assumed.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.functions.clicks import utc_date
from shoreline.operators.columns import keys_after, require_columns
from shoreline.sources import storage
from shoreline.sources.catalog import read_table, table_sink
from shoreline.sources.files import parquet_overwrite

BATCH_COLUMN = "ingest_batch"
#: A file of this name marks a batch that holds the rows of all earlier ones; Spark's readers pass over it.
WHOLE_BATCH = "_holds_earlier_batches"
_COMMIT_FILE = re.compile(r"^commit-(\d{20})\.json$")
_SHARD = re.compile(r"^shard-\d{12}$")
_INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")


class InvalidMarkError(ValueError):
    """The stored mark is not an integer."""


def parse_mark(text: str | None) -> int | None:
    """A stored mark: missing or blank means none; ``0`` is a valid mark."""
    if text is None or not str(text).strip():
        return None
    if not _INTEGER.match(str(text)):
        raise InvalidMarkError(f"stored mark {text!r} is not an integer")
    return int(str(text).strip())


def read_mark_file(spark: SparkSession, path: str) -> int | None:
    """Mark kept as one line of text in a file (missing or empty: no mark)."""
    return parse_mark(storage.read_text(spark, path))


@dataclass(frozen=True)
class Commit:
    batch: int
    mark: int | None
    rows: int
    #: Columns of the dataset up to this batch, as Spark's schema JSON.
    schema: str | None = field(default=None, compare=False)
    #: The first batch that readers see: a full load or a compacted batch replaces all earlier ones.
    first: int = 0
    #: For datasets divided by key: the folder that holds each bucket.
    buckets: dict[str, str] | None = field(default=None, compare=False)


class CommitLog:
    """Append-only log of committed batches: ``commit-<batch>.json`` files in folders of
    ``SHARD_SIZE`` batches each (``shard-<n>``), so that finding the latest commit lists
    the shard names and one shard, never the whole history."""

    SHARD_SIZE = 1000

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _shard(self, batch: int) -> str:
        return f"{self.path}/shard-{batch // self.SHARD_SIZE:012d}"

    def latest_batch(self) -> int | None:
        shards = sorted(n for n in storage.list_names(self.spark, self.path) if _SHARD.match(n))
        for shard in reversed(shards):
            found = [
                int(m.group(1))
                for m in (_COMMIT_FILE.match(n) for n in storage.list_names(self.spark, f"{self.path}/{shard}"))
                if m
            ]
            if found:
                return max(found)
        return None

    def last(self) -> Commit | None:
        """The latest commit, or None when the log is missing or empty."""
        batch = self.latest_batch()
        if batch is None:
            return None
        text = storage.read_text(self.spark, f"{self._shard(batch)}/commit-{batch:020d}.json")
        if text is None or not text.strip():
            return None
        try:
            record = json.loads(text)
        except json.JSONDecodeError as exc:
            raise InvalidMarkError(f"commit record for batch {batch} is not readable") from exc
        mark = record.get("mark")
        return Commit(int(record["batch"]), parse_mark(None if mark is None else str(mark)), int(record.get("rows", 0)), record.get("schema"),
                      int(record.get("first", 0)), record.get("buckets"))

    def append(self, commit: Commit) -> None:
        shard = self._shard(commit.batch)
        storage.make_folder(self.spark, shard)
        record = json.dumps({"batch": commit.batch, "mark": None if commit.mark is None else str(commit.mark),
                             "rows": commit.rows, "schema": commit.schema, "first": commit.first,
                             "buckets": commit.buckets})
        storage.write_text_atomically(self.spark, f"{shard}/commit-{commit.batch:020d}.json", record)


def read_mark(spark: SparkSession, state_path: str) -> int | None:
    """The stored mark: the largest key of the last committed batch, or None."""
    last = CommitLog(spark, state_path).last()
    return None if last is None else last.mark


def ingest_history(spark: SparkSession, state_path: str) -> DataFrame:
    """The commit log as a table ``(batch, mark, rows)``, one row per committed batch,
    read by Spark's JSON source (one small file per batch)."""
    schema = "batch BIGINT, mark STRING, rows BIGINT"
    if CommitLog(spark, state_path).last() is None:
        return spark.createDataFrame([], "batch bigint, mark bigint, rows bigint")
    log = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "commit-*.json")
        .json(state_path)
    )
    return log.select("batch", F.col("mark").cast("long").alias("mark"), "rows")


@dataclass(frozen=True)
class KeyBounds:
    rows: int
    keyed_rows: int
    low: int | None
    high: int | None


def key_bounds(df: DataFrame, key: str) -> KeyBounds:
    """Count, non-NULL key count and key range in one aggregation."""
    r = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keyed"),
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
    ).first()
    return KeyBounds(int(r["rows"]), int(r["keyed"]), r["lo"], r["hi"])


def _landed_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of a landed dataset with their batch, committed or not.

    Files outside the batch folders, as a snapshot copy leaves them, are batch 0. Without a
    recorded schema, the columns of all files are merged.
    """
    names = storage.list_names(spark, path)
    if schema and not any(n.startswith(f"{BATCH_COLUMN}=") or n.endswith(".parquet") for n in names):
        return empty_table(spark, schema).withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
    reader = spark.read.option("basePath", path)
    if schema:
        fields = T.StructType.fromJson(json.loads(schema)).fields
        reader = reader.schema(T.StructType([*fields, T.StructField(BATCH_COLUMN, T.LongType())]))
    else:
        reader = reader.option("mergeSchema", "true")
    batches = [reader.parquet(f"{path}/{BATCH_COLUMN}=*")] if any(n.startswith(f"{BATCH_COLUMN}=") for n in names) else []
    if not batches or any(n.endswith(".parquet") for n in names):
        flat = reader.parquet(f"{path}/*.parquet" if batches else path)
        batches.append(flat.withColumn(BATCH_COLUMN, F.lit(0).cast("long")))
    rows = batches[0].withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    return rows if len(batches) == 1 else rows.unionByName(batches[1], allowMissingColumns=True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """No rows with the columns of a recorded schema."""
    return spark.createDataFrame([], T.StructType.fromJson(json.loads(schema)))


def first_whole_batch(spark: SparkSession, path: str) -> int:
    """The newest batch that replaces all earlier ones, known by a file in its folder; else 0."""
    marked = storage.matching_paths(spark, f"{path}/{BATCH_COLUMN}=*/{WHOLE_BATCH}")
    return max((int(p.split("/")[-2].split("=")[1]) for p in marked), default=0)


def joined_schema(earlier: str | None, source: DataFrame) -> str:
    """The source's columns, and those of earlier batches that it no longer has."""
    fields = list(source.schema.fields)
    known = {f.name for f in fields}
    older = T.StructType.fromJson(json.loads(earlier)).fields if earlier else []
    return T.StructType(fields + [f for f in older if f.name not in known]).json()


class PathSink:
    """Landed dataset at a path, partitioned by ingest batch. A batch written without its
    commit record stays invisible to committed readers."""

    hides_uncommitted = True

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch: int, full: bool) -> None:
        out = df.withColumn(BATCH_COLUMN, F.lit(batch).cast("long"))
        writer = out.write.mode("overwrite").partitionBy(BATCH_COLUMN)
        if not full:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path)

    def read(self, spark: SparkSession, last: Commit | None) -> DataFrame:
        return self.read_batches(spark, last).drop(BATCH_COLUMN)

    def read_batches(self, spark: SparkSession, last: Commit | None) -> DataFrame:
        """The committed rows with their batch."""
        if last is None:
            return _landed_rows(spark, self.path).where(F.lit(False))
        return _landed_rows(spark, self.path, last.schema).where(F.col(BATCH_COLUMN).between(last.first, last.batch))

    def holds_data(self, spark: SparkSession) -> bool:
        return any(not name.startswith(("_", ".")) for name in storage.list_names(spark, self.path))

    def discard(self, spark: SparkSession, batch: int) -> None:
        """Remove a batch that the current run has written and then refused."""
        storage.delete_own(spark, f"{self.path.rstrip('/')}/{BATCH_COLUMN}={batch}")


class TableSink:
    """Catalog table ``namespace.table``: a full load creates or replaces it, a delta
    appends. The table holds the source columns only, so exactly-once depends on the
    table format's own commit; on plain Parquet tables a crash between the append and
    the commit record can repeat a batch."""

    hides_uncommitted = False

    def __init__(self, table: str, namespace: str = "raw", fmt: str = "parquet", location: str | None = None):
        self.table, self.namespace, self.fmt, self.location = table, namespace, fmt, location

    def write(self, df: DataFrame, batch: int, full: bool) -> None:
        table_sink(df, self.table, "overwrite" if full else "append", self.namespace, self.fmt, self.location)

    def read(self, spark: SparkSession, last: Commit | None) -> DataFrame:
        return read_table(spark, self.table, self.namespace)


@dataclass(frozen=True)
class IngestRun:
    batch: int | None
    low: int | None
    high: int | None
    rows: int
    full_load: bool
    published: bool
    results: DataFrame | None = None


def check_key(source: DataFrame, key: str) -> None:
    require_columns(source, [key])
    if not isinstance(source.schema[key].dataType, T.IntegralType):
        raise TypeError(f"incremental key {key!r} must be an integer column, not {source.schema[key].dataType}")


def incremental_ingest(
    source: DataFrame,
    key: str,
    sink: PathSink | TableSink | str,
    state_path: str,
    suite=None,
    staging_path: str | None = None,
) -> IngestRun:
    """Land the rows of ``source`` whose ``key`` lies above the stored mark.

    No mark: load everything and replace the dataset. With a mark: add only the new
    keys. No new rows: write nothing and keep the mark. NULL keys are rejected. With a
    ``suite`` the batch is staged at ``staging_path`` and validated there first; any
    failing check publishes nothing and leaves the mark where it was.

    A first load into a new path and every delta run into a path read the source once: the
    row count, NULL keys and new mark are measured while the batch is written, and the mark
    is the largest key written. A full load over an existing dataset, which replaces it, and
    any load into a sink that cannot hide an uncommitted batch first probe the source
    (count, NULL keys, largest key), so that an empty or NULL-keyed source changes nothing,
    and then read up to that largest key.
    """
    spark = source.sparkSession
    sink = PathSink(sink) if isinstance(sink, str) else sink
    log = CommitLog(spark, state_path)
    last = log.last()
    check_key(source, key)
    low = None if last is None else last.mark
    full = last is None or low is None
    batch = (0 if last is None else last.batch) + 1
    k = F.col(key)
    if full and sink.hides_uncommitted and not sink.holds_data(spark):
        data = source
    elif full or not sink.hides_uncommitted:
        probe = source if full else source.where((k > F.lit(low)) | k.isNull())
        bounds = key_bounds(probe, key)
        if bounds.rows == 0:
            return IngestRun(None, low, low, 0, full, False)
        if bounds.keyed_rows < bounds.rows:
            raise ValueError(f"{bounds.rows - bounds.keyed_rows} source rows have a NULL {key!r}")
        data = keys_after(source, key, low, bounds.high)
    else:
        # NULL keys are read too, so that they are seen and the batch is refused.
        data = source.where((k > F.lit(low)) | k.isNull())

    def measured(df: DataFrame, name: str):
        seen = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        return df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count(k).alias("keyed"), F.max(k).alias("high")), seen

    def refuse_null_keys(metrics) -> None:
        if metrics["keyed"] < metrics["rows"]:
            raise ValueError(f"{metrics['rows'] - metrics['keyed']} source rows have a NULL {key!r}")

    def nothing_new() -> IngestRun:
        if last is None and sink.hides_uncommitted:
            # So that readers of a dataset without rows yet see its columns.
            log.append(Commit(0, None, 0, joined_schema(None, source)))
        return IngestRun(None, low, low, 0, full, False)

    results = None
    staged = None
    if suite is not None:
        from shoreline.operators.quality import validate_suite

        if staging_path is None:
            raise ValueError("a validated ingest needs a staging path")
        staged = f"{staging_path.rstrip('/')}/batch-{batch:020d}"
        observed, seen = measured(data, f"stage-{batch}")
        parquet_overwrite(observed, staged)
        metrics = seen.get
        if metrics["rows"] == 0:
            return nothing_new()
        refuse_null_keys(metrics)
        data = spark.read.parquet(staged)
        checked = validate_suite(data, suite)
        # One row per check: small enough to keep, and it must outlive the staged files.
        rows = checked.collect()
        results = spark.createDataFrame(rows, checked.schema)
        if not all(r["success"] for r in rows):
            return IngestRun(batch, low, metrics["high"], metrics["rows"], full, False, results)

    observed, seen = measured(data, f"ingest-{batch}")
    sink.write(observed, batch, full)
    metrics = seen.get
    if metrics["rows"] == 0:
        return nothing_new()
    if metrics["keyed"] < metrics["rows"] and sink.hides_uncommitted:
        sink.discard(spark, batch)
    refuse_null_keys(metrics)
    high = int(metrics["high"])
    first = 0 if last is None else batch if full else last.first
    log.append(Commit(batch, high, int(metrics["rows"]), joined_schema(None if full else last.schema, source), first))
    if staged is not None:
        storage.delete_own(spark, staged)
    return IngestRun(batch, low, high, int(metrics["rows"]), full, True, results)


def incremental_ingest_jdbc(
    spark: SparkSession,
    conn,
    table: str,
    key: str,
    sink: PathSink | TableSink | str,
    state_path: str,
    num_partitions: int | None = None,
    suite=None,
    staging_path: str | None = None,
) -> IngestRun:
    """Incremental ingest of a database table with a parallel read of the delta only.

    The mark is read first, so the readers split the key range above it (bounds from one
    aggregate query in the database) rather than the whole table's range, where every
    new row would fall into the last reader.
    """
    from shoreline.sources.jdbc import jdbc_scan, key_range

    mark = read_mark(spark, state_path)
    if mark is None:
        source = jdbc_scan(spark, conn, table, split_on=key, num_partitions=num_partitions)
    else:
        # The key filter itself (above the mark, or NULL so that NULL keys are refused) is
        # added by the ingest and pushed into the database's WHERE clause.
        low, high = key_range(spark, conn, table, key, after=mark)
        source = jdbc_scan(spark, conn, table, split_on=key, num_partitions=num_partitions, bounds=(low, high))
    return incremental_ingest(source, key, sink, state_path, suite=suite, staging_path=staging_path)


def committed_read(spark: SparkSession, sink: PathSink | TableSink | str, state_path: str) -> DataFrame:
    """The landed data as readers should see it: committed batches only, without the
    batch column. Partition pruning keeps uncommitted batches out of the scan."""
    sink = PathSink(sink) if isinstance(sink, str) else sink
    return sink.read(spark, CommitLog(spark, state_path).last())


def recover_mark(spark: SparkSession, landed_path: str, key: str, state_path: str) -> DataFrame:
    """Rebuild a lost or emptied mark from the landed data and store it.

    Returns one row ``(mark, landed_rows)``: the largest non-NULL key (NULL when there is
    none) and the number of landed rows, from one aggregation.
    """
    first = first_whole_batch(spark, landed_path)
    landed = _landed_rows(spark, landed_path).where(F.col(BATCH_COLUMN) >= first)
    r = landed.agg(F.max(key).alias("mark"), F.count(F.lit(1)).alias("landed_rows"), F.max(BATCH_COLUMN).alias("batch")).first()
    mark = r["mark"]
    if mark is not None:
        log = CommitLog(spark, state_path)
        latest = log.latest_batch()
        # Records are never replaced: an unusable latest one is followed by a new number.
        batch = int(r["batch"]) if latest is None else max(int(r["batch"]), latest + 1)
        log.append(Commit(batch, int(mark), int(r["landed_rows"]), landed.drop(BATCH_COLUMN).schema.json(), first))
    schema = T.StructType(
        [T.StructField("mark", T.LongType(), True), T.StructField("landed_rows", T.LongType(), False)]
    )
    return spark.createDataFrame([(None if mark is None else int(mark), int(r["landed_rows"]))], schema)


def deduplicate_landed(spark: SparkSession, landed_path: str, key: str, staging_path: str) -> DataFrame:
    """Repair a landed dataset whose batch was appended twice: keep one row per key.

    The repaired rows are staged in a new folder below ``staging_path``, then replace the dataset (Spark cannot overwrite a path
    it is reading), and the staged copy is removed. Rows stay in their batch folders, so
    later runs and readers find them. Returns the repaired dataset.
    """
    batched = any(n.startswith(f"{BATCH_COLUMN}=") for n in storage.list_names(spark, landed_path))
    landed = _landed_rows(spark, landed_path).where(F.col(BATCH_COLUMN) >= first_whole_batch(spark, landed_path))
    staged = f"{staging_path.rstrip('/')}/repair-{uuid.uuid4().hex[:12]}"
    parquet_overwrite((landed if batched else landed.drop(BATCH_COLUMN)).dropDuplicates([key]), staged)
    parquet_overwrite(spark.read.parquet(staged), landed_path, partition_by=[BATCH_COLUMN] if batched else None)
    storage.delete_own(spark, staged)
    return spark.read.parquet(landed_path)


def snapshot_ingest(source: DataFrame, target: str) -> DataFrame:
    """Replace the landed copy at ``target`` with the source's current rows; an empty
    source still replaces it. Returns the landed copy."""
    parquet_overwrite(source, target)
    return source.sparkSession.read.parquet(target)


def partitioned_snapshot_ingest(source: DataFrame, target: str, time_col: str = "timestamp") -> DataFrame:
    """Replace ``target`` with one folder per UTC date of ``time_col``.

    A rebalance on the date lets adaptive execution split big days across tasks, so
    each task writes few files and no day lands on a single task. Returns the dataset
    read back, with ``event_date`` taken from the folder names.
    """
    dated = source.withColumn("event_date", utc_date(time_col)).hint("rebalance", "event_date")
    parquet_overwrite(dated, target, partition_by=["event_date"])
    schema = T.StructType(list(source.schema.fields) + [T.StructField("event_date", T.DateType(), True)])
    return source.sparkSession.read.schema(schema).parquet(target)


def date_slice(spark: SparkSession, target: str, day) -> DataFrame:
    """Rows of one date from a date-partitioned landing; only that folder is read."""
    return spark.read.parquet(target).where(F.col("event_date") == F.lit(day))
