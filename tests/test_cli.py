"""Command-line jobs run in the test session."""

from __future__ import annotations

import os

from shoreline.cli import run
from shoreline.plans.ingest import committed_read


def test_incremental_then_analysis_then_validate(spark, tables_dir, scratch):
    shoppers = os.path.join(tables_dir, "shoppers.parquet")
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    first = run(spark, ["incremental", "--parquet", shoppers, "--key", "id", "--target", landed, "--state", state])
    assert first["published"] and first["rows"] == spark.read.parquet(shoppers).count()
    again = run(spark, ["incremental", "--parquet", shoppers, "--key", "id", "--target", landed, "--state", state])
    assert again["rows"] == 0 and not again["published"]
    assert committed_read(spark, landed, state).count() == first["rows"]

    summary = run(spark, ["analysis", "--input", landed, "--state", state, "--output-base", f"{scratch}/out"])
    assert summary["segment_rows"] == spark.read.parquet(f"{scratch}/out/segment").count()

    suites = os.path.join(tables_dir, "check_suites.parquet")
    trips = os.path.join(tables_dir, "trips.parquet")
    for run_id in (1, 2):
        checked = run(spark, ["validate", "--input", trips, "--suites", suites, "--suite", "trips_taxi",
                              "--split-col", "vendor_id", "--results", f"{scratch}/results", "--run-id", str(run_id)])
    assert spark.read.parquet(f"{scratch}/results").count() == 2 * checked["checks"]


def test_snapshot_by_date(spark, tables_dir, scratch):
    events = os.path.join(tables_dir, "web_events.parquet")
    run(spark, ["snapshot", "--parquet", events, "--target", f"{scratch}/events", "--partition-by-date", "timestamp"])
    assert spark.read.parquet(f"{scratch}/events").count() == spark.read.parquet(events).count()
    assert any(name.startswith("event_date=") for name in os.listdir(f"{scratch}/events"))


def test_refresh_ingests_then_publishes_over_everything_committed(spark, tables_dir, scratch):
    shoppers = os.path.join(tables_dir, "shoppers.parquet")
    args = ["refresh", "--parquet", shoppers, "--key", "id", "--target", f"{scratch}/landed",
            "--state", f"{scratch}/state", "--output-base", f"{scratch}/out"]
    first = run(spark, args)
    again = run(spark, args)
    assert first["rows"] > 0 and again["rows"] == 0
    assert first["segment_rows"] == again["segment_rows"] == spark.read.parquet(f"{scratch}/out/segment").count()
    hist = spark.read.parquet(f"{scratch}/out/age_histogram")
    assert sum(r.customer_count for r in hist.collect()) == spark.read.parquet(shoppers).count()


def test_incremental_into_a_catalog_table(spark, tables_dir, scratch):
    from shoreline.sources.catalog import ensure_namespace, read_table

    ensure_namespace(spark, "landing", f"{scratch}/landing.db")
    shoppers = os.path.join(tables_dir, "shoppers.parquet")
    args = ["incremental", "--parquet", shoppers, "--key", "id", "--target-table", "landing.people", "--state", f"{scratch}/state"]
    assert run(spark, args)["published"] and not run(spark, args)["published"]
    assert read_table(spark, "people", "landing").count() == spark.read.parquet(shoppers).count()


def test_stream_lands_what_has_arrived(spark, scratch):
    args = ["stream", "--folder", f"{scratch}/in", "--schema", "id bigint", "--target", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"]
    for upto in (3, 5):
        spark.range(upto).write.mode("append").parquet(f"{scratch}/in")
        run(spark, args)
    assert spark.read.parquet(f"{scratch}/out").count() == 8


def test_schedule_loads_each_row_once(spark, scratch):
    from shoreline.sources.catalog import ensure_namespace, read_table

    ensure_namespace(spark, "timed", f"{scratch}/timed.db")
    args = ["schedule", "--once"]
    for name in ("a", "b"):
        args += ["--load", f"{scratch}/{name}=timed.{name}"]
    spark.range(4).write.parquet(f"{scratch}/a")
    spark.range(0).write.parquet(f"{scratch}/b")
    assert run(spark, args)["rows"] == {"timed.a": 4, "timed.b": 0}
    spark.range(4, 9).write.mode("append").parquet(f"{scratch}/a")
    assert run(spark, args)["rows"] == {"timed.a": 5, "timed.b": 0} and run(spark, args)["rows"]["timed.a"] == 0
    assert sorted(r.id for r in read_table(spark, "a", "timed").collect()) == list(range(9))
    assert read_table(spark, "b", "timed").count() == 0


def test_late_commits_then_compaction(spark, scratch):
    rows = spark.range(100)
    rows.where("id % 3 > 0").write.parquet(f"{scratch}/early")
    rows.repartition(3).write.parquet(f"{scratch}/late")
    place = ["--target", f"{scratch}/landed", "--state", f"{scratch}/state"]
    landed = [run(spark, ["late-commits", "--parquet", f"{scratch}/{name}", "--key", "id", *place])["rows"] for name in ("early", "late", "late")]
    assert landed == [66, 34, 0]
    assert run(spark, ["compact", *place])["written"] and not run(spark, ["compact", *place])["written"]
    assert committed_read(spark, f"{scratch}/landed", f"{scratch}/state").count() == 100
