"""Landing jobs run over the shared tables, each into a fresh folder under the shared root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.operators.ordering import preview
from shoreline.plans.ingest import partitioned_snapshot_ingest
from shoreline.session import load_table, run_folder
from shoreline.sources.files import parquet_round_trip


def partitioned_snapshot_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web events landed in one folder per UTC event date, read back."""
    target = f"{run_folder(spark, 'partitioned_snapshot_ingest')}/web_events"
    return partitioned_snapshot_ingest(load_table(spark, tables_dir, "web_events"), target)


def parquet_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample people written as Parquet and read back, repeated rows included."""
    target = f"{run_folder(spark, 'parquet_round_trip')}/residents"
    back = parquet_round_trip(load_table(spark, tables_dir, "residents"), target)
    preview(back, 20).collect()
    return back


# Reference SQL, for tests.
PARTITIONED_SNAPSHOT_INGEST_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM web_events
"""

PARQUET_ROUND_TRIP_SQL = """
SELECT id, name, age, city FROM residents
"""
