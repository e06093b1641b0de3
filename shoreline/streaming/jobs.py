"""Structured Streaming jobs: land files or topic records as they arrive, and keep
running aggregates.

Every job keeps its progress in a checkpoint folder, so a restart resumes where the last
committed micro-batch ended. Landing jobs use the file sink, whose own commit log makes
each micro-batch appear exactly once to readers. Aggregates count every row however late
it is, so they keep their state without a watermark: their state is one row per key (or
per window and key), which grows with the time covered and the number of keys, not with
the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoreline.operators.customers import customer_segment
from shoreline.operators.feed import EVENT_COLUMNS, EVENT_SCHEMA, FEED_COLUMNS, parse_feed

# Partition values of the landed topic records.
LANDED = "landed"
QUARANTINED = "quarantined"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``folder``, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_feed_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A message topic as a feed stream with ``feed_partition, feed_offset, msg_key,
    payload, published_at``, the columns the feed jobs read. Needs Spark's Kafka
    connector on the classpath; ``options`` pass through (for example
    ``startingOffsets`` or ``minPartitions`` to split topic partitions across more tasks).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load().select(
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("published_at"),
    )


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def land_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    partition_by: Sequence[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet dataset. ``available_now`` processes what has arrived
    and stops; otherwise the job runs every ``interval``."""
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def stream_ingest(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``target`` current with the files arriving in ``folder``."""
    stream = file_stream(spark, folder, schema, fmt, max_files_per_trigger=max_files_per_trigger)
    return land_stream(stream, target, checkpoint, available_now, interval)


def stream_customer_segment(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the customer segment as new profile files arrive."""
    stream = file_stream(spark, folder, schema, max_files_per_trigger=max_files_per_trigger)
    return land_stream(customer_segment(stream), target, checkpoint, available_now, interval)


def message_stream_ingest(
    feed_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Land topic records, parsed, in one pass: well-formed records under
    ``status=landed`` with their event columns, malformed ones under
    ``status=quarantined`` with their payload for inspection and replay.

    ``feed_stream`` has ``feed_partition, feed_offset, published_at, payload``; a
    Kafka source maps to it by renaming ``partition``, ``offset``, ``timestamp`` and
    ``CAST(value AS STRING)``.
    """
    parsed = parse_feed(feed_stream).select(
        *FEED_COLUMNS,
        F.when(F.col("well_formed"), F.lit(LANDED)).otherwise(F.lit(QUARANTINED)).alias("status"),
        F.when(~F.col("well_formed"), F.col("payload")).alias("payload"),
        *EVENT_COLUMNS,
    )
    return land_stream(parsed, target, checkpoint, available_now, interval, partition_by=["status"])


def landed_feed_events(spark: SparkSession, target: str) -> DataFrame:
    """Well-formed records landed by ``message_stream_ingest``; only their folder is read."""
    data = spark.read.parquet(target)
    return data.where(F.col("status") == F.lit(LANDED)).select(*FEED_COLUMNS, *EVENT_COLUMNS)


def landed_feed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    data = spark.read.parquet(target)
    return data.where(F.col("status") == F.lit(QUARANTINED)).select(*FEED_COLUMNS, "payload")


def stream_feed_dedup(
    feed_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Hold each well-formed event id once, from its earliest published copy so far.

    A copy that arrives later but was published earlier replaces the one held. Read the
    result with ``read_feed_events``; a restart repeats and loses nothing.
    """
    return _keep_earliest(feed_stream, EVENT_COLUMNS, target, checkpoint, available_now, interval)


def read_feed_events(spark: SparkSession, target: str) -> DataFrame:
    """The distinct events that ``stream_feed_dedup`` holds now."""
    return _newest_copies(spark, EVENT_COLUMNS, target)


def _keep_earliest(
    feed_stream: DataFrame, columns: Sequence[str], target: str, checkpoint: str, available_now: bool, interval: str | None
) -> StreamingQuery:
    """Keep ``columns`` of every event's earliest copy; the state holds one row per event id."""
    events = parse_feed(feed_stream).where(F.col("well_formed") & F.col("id").isNotNull())
    order = F.struct("published_at", "feed_partition", "feed_offset")
    fields = F.struct(*(c for c in columns if c != "id"))
    earliest = events.groupBy("id").agg(F.min_by(fields, order).alias("event")).select("id", "event.*")
    return _add_changes(earliest, target, checkpoint, available_now, interval)


def _newest_copies(spark: SparkSession, columns: Sequence[str], target: str) -> DataFrame:
    fields = [T.StructField("batch", T.LongType()), *(f for f in EVENT_SCHEMA.fields if f.name in columns)]
    changes = spark.read.schema(T.StructType(fields)).parquet(target)
    newest = changes.groupBy("id").agg(F.max_by(F.struct(*(c for c in columns if c != "id")), "batch").alias("event"))
    return newest.select("id", "event.*").select(*columns)


def _add_changes(result: DataFrame, target: str, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    """Run an aggregate in update mode; each micro-batch adds the rows that it changed.

    They go to a folder with the batch's number, which a re-run batch replaces. Nothing that an
    earlier batch wrote is touched, so a stop at any point loses no row; readers take the
    newest row of each key.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def _complete_result(result: DataFrame, target: str, checkpoint: str, available_now: bool, interval: str | None):
    """Run an aggregate in complete mode; each micro-batch replaces ``target`` with the
    whole current result, so a re-run batch rewrites the same answer."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def read_window_counts(spark: SparkSession, target: str, key: str = "event_type") -> DataFrame:
    """The current window counts kept by ``windowed_counts``; no rows when the stream has had
    no event yet. Counts only grow, so the largest one of a window is the newest."""
    counts = spark.read.schema(f"window_start timestamp, window_end timestamp, `{key}` string, events long").parquet(target)
    return counts.groupBy("window_start", "window_end", key).agg(F.max("events").alias("events"))


def running_totals(
    stream: DataFrame, key: str, target: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Total rows per ``key`` value since the stream began, as ``(key, events)``."""
    totals = stream.groupBy(key).agg(F.count(F.lit(1)).alias("events"))
    return _complete_result(totals, target, checkpoint, available_now, interval)


def windowed_counts_of(stream: DataFrame, time_col: str, key: str, width: str = "5 minutes") -> DataFrame:
    """Rows per tumbling window (aligned to UTC midnight) and ``key`` value."""
    counted = stream.groupBy(F.window(time_col, width).alias("w"), key).agg(F.count(F.lit(1)).alias("events"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "events"
    )


def windowed_counts(
    stream: DataFrame,
    time_col: str,
    key: str,
    target: str,
    checkpoint: str,
    width: str = "5 minutes",
    available_now: bool = True,
    interval: str | None = None,
    allowed_lateness: str | None = None,
) -> StreamingQuery:
    """Keep per-window counts current.

    Without ``allowed_lateness`` every row counts in its own window however late it
    arrives; each micro-batch adds the windows it changed to ``target`` (read it with
    ``read_window_counts``). With it (for example
    "2 days") the job keeps a watermark: a window is appended to ``target`` once, when the
    watermark passes its end, its state is dropped, and rows later than that are not
    counted, which bounds the state of a stream that runs for years.
    """
    if allowed_lateness is None:
        return _add_changes(windowed_counts_of(stream, time_col, key, width), target, checkpoint, available_now, interval)
    bounded = windowed_counts_of(stream.withWatermark(time_col, allowed_lateness), time_col, key, width)
    return land_stream(bounded, target, checkpoint, available_now, interval)


def feed_event_windows(
    feed_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the earliest published copy of every well-formed event, for counts by window;
    ``read_feed_windows`` counts them."""
    return _keep_earliest(feed_stream, ["id", "timestamp", "event_type"], target, checkpoint, available_now, interval)


def read_feed_windows(spark: SparkSession, target: str, width: str = "5 minutes") -> DataFrame:
    """Distinct events per event-time window and event type, as ``feed_event_windows`` has
    them so far; events without a time are in no window."""
    newest = _newest_copies(spark, ["id", "timestamp", "event_type"], target)
    return windowed_counts_of(newest.where("timestamp is not null"), "timestamp", "event_type", width)
