"""Publish only validated data: stage once, validate the staged copy, then publish.

The source is read exactly once, into staging, so the data that was validated is the
data that is published even when the source changes meanwhile. On failure the target is
left untouched and the staged copy is kept for inspection.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoreline.operators.quality import Suite, validate_suite
from shoreline.session import load_table, run_folder
from shoreline.sources import storage
from shoreline.sources.files import parquet_overwrite


@dataclass(frozen=True)
class ValidatedWrite:
    results: DataFrame
    published: bool


def validated_write(df: DataFrame, suite: Suite, target: str, staging_path: str) -> ValidatedWrite:
    """Stage ``df`` in a new folder below ``staging_path``, run ``suite`` on the staged copy
    in one pass, and replace ``target`` with it only when every check passes."""
    spark = df.sparkSession
    staged_path = f"{staging_path.rstrip('/')}/staged-{uuid.uuid4().hex[:12]}"
    parquet_overwrite(df, staged_path)
    staged = spark.read.parquet(staged_path)
    checked = validate_suite(staged, suite)
    # One row per check; kept apart from the staged files it was computed from.
    rows = checked.collect()
    results = spark.createDataFrame(rows, checked.schema)
    if not all(r["success"] for r in rows):
        return ValidatedWrite(results, False)
    parquet_overwrite(staged, target)
    storage.delete_own(spark, staged_path)
    return ValidatedWrite(results, True)


def validated_snapshot_ingest(source: DataFrame, suite: Suite, target: str, staging_path: str) -> ValidatedWrite:
    """Snapshot copy of ``source`` published only when ``suite`` passes on the staged copy."""
    return validated_write(source, suite, target, staging_path)


def _suite(spark: SparkSession, tables_dir: str, name: str) -> Suite:
    from shoreline.operators.quality import load_suite

    return load_suite(load_table(spark, tables_dir, "check_suites"), name)


def validated_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips validated with the taxi suite before publishing."""
    base = run_folder(spark, "validated_write")
    trips = load_table(spark, tables_dir, "trips")
    return validated_write(trips, _suite(spark, tables_dir, "trips_taxi"), f"{base}/trips", f"{base}/staging").results


def validated_snapshot_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web events snapshot published only if the landing suite passes."""
    base = run_folder(spark, "validated_snapshot_ingest")
    events = load_table(spark, tables_dir, "web_events")
    suite = _suite(spark, tables_dir, "web_events_landing")
    return validated_snapshot_ingest(events, suite, f"{base}/web_events", f"{base}/staging").results


# Reference SQL for the web events landing suite, for tests.
VALIDATED_SNAPSHOT_INGEST_SQL = """
SELECT 'web_events_landing' AS suite, c AS "check", col AS "column", CAST(n AS BIGINT) AS row_count,
       CAST(missing AS BIGINT) AS missing_count, CAST(unexpected AS BIGINT) AS unexpected_count,
       unexpected = 0 AS success
FROM (
  SELECT 'not_null' AS c, 'user_id' AS col, count(*) AS n, count(*) FILTER (WHERE user_id IS NULL) AS missing,
         count(*) FILTER (WHERE user_id IS NULL) AS unexpected FROM web_events
  UNION ALL
  SELECT 'not_null', 'timestamp', count(*), count(*) FILTER (WHERE "timestamp" IS NULL),
         count(*) FILTER (WHERE "timestamp" IS NULL) FROM web_events
  UNION ALL
  SELECT 'between', 'id', count(*), count(*) FILTER (WHERE id IS NULL),
         count(*) FILTER (WHERE id IS NOT NULL AND id < 1) FROM web_events
) checks
"""
