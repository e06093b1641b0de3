"""Streaming jobs run over the shared tables: each table file is read as a file stream
until everything available is processed, then the sink is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.session import run_folder
from shoreline.streaming import jobs


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` in ``tables_dir`` as a file stream with its own schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    # As a pattern, the path matches a single file as well as a folder of part files.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[t]")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_event_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "streaming_event_totals")
    _finish(jobs.running_totals(table_stream(spark, tables_dir, "web_events"), "event_type", f"{base}/totals",
                                f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/totals")


def windowed_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "windowed_event_counts")
    stream = table_stream(spark, tables_dir, "web_events")
    _finish(jobs.windowed_counts(stream, "timestamp", "event_type", f"{base}/counts", f"{base}/checkpoint"))
    return jobs.read_window_counts(spark, f"{base}/counts")


def message_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "message_stream_ingest")
    _finish(jobs.message_stream_ingest(table_stream(spark, tables_dir, "event_feed"), f"{base}/landed",
                                       f"{base}/checkpoint"))
    return jobs.landed_feed_events(spark, f"{base}/landed")


def feed_event_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "feed_event_windows")
    _finish(jobs.feed_event_windows(table_stream(spark, tables_dir, "event_feed"), f"{base}/events",
                                    f"{base}/checkpoint"))
    return jobs.read_feed_windows(spark, f"{base}/events")


# Reference SQL over web_events, for tests.
STREAMING_EVENT_TOTALS_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS events FROM web_events GROUP BY event_type
"""

WINDOWED_EVENT_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300 + 300) AS window_end,
       event_type, CAST(count(*) AS BIGINT) AS events
FROM web_events
GROUP BY 1, 2, 3
"""
