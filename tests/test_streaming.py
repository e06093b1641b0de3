"""Structured Streaming jobs: restarts on a checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import datetime
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoreline.operators.customers import customer_segment
from shoreline.operators.feed import deduplicate_events, parse_feed
from shoreline.session import load_table
from shoreline.streaming import jobs
from shoreline.streaming.tables import WINDOWED_EVENT_COUNTS_SQL, table_stream
from tests.conftest import assert_matches_sql

UTC = datetime.timezone.utc


def _arrive(df, folder, part):
    df.coalesce(1).write.parquet(os.path.join(folder, f"part-{part}"))


def _thirds(df):
    ids = sorted(r.id for r in df.select("id").collect())
    a, b = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    return [df.where(F.col("id") <= a), df.where((F.col("id") > a) & (F.col("id") <= b)), df.where(F.col("id") > b)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_resumes_after_a_restart(spark, tables_dir, scratch):
    events = load_table(spark, tables_dir, "web_events")
    arrivals, target, ck = f"{scratch}/in", f"{scratch}/landed", f"{scratch}/ck"
    parts = _thirds(events)
    _arrive(parts[0], arrivals, 1)
    _arrive(parts[1], arrivals, 2)
    jobs.stream_ingest(spark, f"{arrivals}/*", events.schema, target, ck).awaitTermination()
    _arrive(parts[2], arrivals, 3)
    jobs.stream_ingest(spark, f"{arrivals}/*", events.schema, target, ck).awaitTermination()
    jobs.stream_ingest(spark, f"{arrivals}/*", events.schema, target, ck).awaitTermination()
    assert _same(spark.read.parquet(target), events)


def test_stream_segment_after_a_restart(spark, tables_dir, scratch):
    shoppers = load_table(spark, tables_dir, "shoppers")
    arrivals, target, ck = f"{scratch}/in", f"{scratch}/segment", f"{scratch}/ck"
    parts = _thirds(shoppers)
    _arrive(parts[0], arrivals, 1)
    _arrive(parts[1], arrivals, 2)
    jobs.stream_customer_segment(spark, f"{arrivals}/*", shoppers.schema, target, ck).awaitTermination()
    _arrive(parts[2], arrivals, 3)
    jobs.stream_customer_segment(spark, f"{arrivals}/*", shoppers.schema, target, ck).awaitTermination()
    assert _same(spark.read.parquet(target), customer_segment(shoppers))


def test_running_totals_restart_without_double_counting(spark, tables_dir, scratch):
    events = load_table(spark, tables_dir, "web_events")
    arrivals, target, ck = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/ck"
    parts = _thirds(events)
    _arrive(parts[0], arrivals, 1)
    jobs.running_totals(jobs.file_stream(spark, f"{arrivals}/*", events.schema), "event_type", target, ck)\
        .awaitTermination()
    _arrive(parts[1], arrivals, 2)
    _arrive(parts[2], arrivals, 3)
    jobs.running_totals(jobs.file_stream(spark, f"{arrivals}/*", events.schema), "event_type", target, ck)\
        .awaitTermination()
    expected = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    assert _same(spark.read.parquet(target), expected)


def test_windowed_counts_keep_late_rows(spark, scratch):
    def at(h, m):
        return datetime.datetime(2026, 3, 2, h, m, tzinfo=UTC)

    schema = "id bigint, timestamp timestamp, event_type string"
    arrivals, target, ck = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ck"
    _arrive(spark.createDataFrame([(1, at(10, 0), "view"), (2, at(10, 4), "view"), (3, at(10, 5), "View")], schema),
            arrivals, 1)

    def start():
        stream = jobs.file_stream(spark, f"{arrivals}/*", schema)
        return jobs.windowed_counts(stream, "timestamp", "event_type", target, ck)

    start().awaitTermination()
    # A row three days late arrives after the others.
    _arrive(spark.createDataFrame([(4, at(10, 1) - datetime.timedelta(days=3), "view"), (5, at(10, 2), "view")],
                                  schema), arrivals, 2)
    start().awaitTermination()
    got = sorted((r.window_start, r.event_type, r.events) for r in jobs.read_window_counts(spark, target).collect())
    assert got == [
        (datetime.datetime(2026, 2, 27, 10, 0), "view", 1),
        (datetime.datetime(2026, 3, 2, 10, 0), "view", 3),
        (datetime.datetime(2026, 3, 2, 10, 5), "View", 1),
    ]


def test_windowed_counts_over_the_table_match_reference_sql(spark, tables_dir, duck, scratch):
    query = jobs.windowed_counts(table_stream(spark, tables_dir, "web_events"), "timestamp", "event_type",
                                 f"{scratch}/counts", f"{scratch}/ck")
    query.awaitTermination()
    assert_matches_sql(jobs.read_window_counts(spark, f"{scratch}/counts"), duck, WINDOWED_EVENT_COUNTS_SQL)


def test_message_ingest_and_stream_dedup_after_restart(spark, tables_dir, scratch):
    feed = load_table(spark, tables_dir, "event_feed")
    offsets = sorted(r.feed_offset for r in feed.select("feed_offset").distinct().collect())
    cut = offsets[len(offsets) // 2]
    arrivals = f"{scratch}/in"
    _arrive(feed.where(F.col("feed_offset") <= cut), arrivals, 1)

    def run():
        stream = jobs.file_stream(spark, f"{arrivals}/*", feed.schema)
        jobs.message_stream_ingest(stream, f"{scratch}/landed", f"{scratch}/ck1").awaitTermination()
        stream = jobs.file_stream(spark, f"{arrivals}/*", feed.schema)
        jobs.stream_feed_dedup(stream, f"{scratch}/unique", f"{scratch}/ck2").awaitTermination()
        stream = jobs.file_stream(spark, f"{arrivals}/*", feed.schema)
        jobs.feed_event_windows(stream, f"{scratch}/windows", f"{scratch}/ck3").awaitTermination()

    run()
    _arrive(feed.where(F.col("feed_offset") > cut), arrivals, 2)
    run()
    parsed = parse_feed(feed)
    landed = jobs.landed_feed_events(spark, f"{scratch}/landed")
    assert landed.count() == parsed.where("well_formed").count()
    quarantine = jobs.landed_feed_quarantine(spark, f"{scratch}/landed")
    assert quarantine.count() == parsed.where("NOT well_formed").count()
    assert _same(jobs.read_feed_events(spark, f"{scratch}/unique"), deduplicate_events(parsed))
    windows = jobs.read_feed_windows(spark, f"{scratch}/windows")
    timed = deduplicate_events(parsed).where(F.col("timestamp").isNotNull()).count()
    assert windows.agg(F.sum("events")).first()[0] == timed


@pytest.mark.parametrize("batches", [1, 2])
def test_feed_windows_count_the_earliest_published_copy(spark, tables_dir, scratch, batches):
    schema = load_table(spark, tables_dir, "event_feed").select("feed_offset", "feed_partition", "payload", "published_at").schema

    def copy(offset, minute):
        # Made-up event whose copies differ in their time.
        payload = f'{{"id": 1, "timestamp": "2026-03-02T10:{minute:02d}:00Z", "user_id": "U1", "event_type": "view"}}'
        return offset, 0, payload, datetime.datetime(2026, 3, 2, 11, minute, tzinfo=UTC)

    copies = [copy(2, 30), copy(1, 10)]
    for part in range(batches):
        chunk = copies if batches == 1 else copies[part : part + 1]
        _arrive(spark.createDataFrame(chunk, schema), f"{scratch}/in", part)
        stream = jobs.file_stream(spark, f"{scratch}/in/*", schema)
        jobs.feed_event_windows(stream, f"{scratch}/events", f"{scratch}/ck").awaitTermination()
        stream = jobs.file_stream(spark, f"{scratch}/in/*", schema)
        jobs.stream_feed_dedup(stream, f"{scratch}/unique", f"{scratch}/ck2").awaitTermination()
    held = jobs.read_feed_events(spark, f"{scratch}/unique").collect()
    assert [(r.id, r.timestamp.minute) for r in held] == [(1, 10)]
    got = [(r.window_start.minute, r.events) for r in jobs.read_feed_windows(spark, f"{scratch}/events").collect()]
    assert got == [(10, 1)]


def test_stream_dedup_on_the_rocksdb_state_store(spark, tables_dir, scratch):
    from shoreline.session import SESSION_DEFAULTS

    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, SESSION_DEFAULTS[key])
    try:
        feed = load_table(spark, tables_dir, "event_feed")
        _arrive(feed, f"{scratch}/in", 1)
        stream = jobs.file_stream(spark, f"{scratch}/in/*", feed.schema)
        jobs.stream_feed_dedup(stream, f"{scratch}/unique", f"{scratch}/ck").awaitTermination()
    finally:
        spark.conf.set(key, previous)
    assert _same(jobs.read_feed_events(spark, f"{scratch}/unique"), deduplicate_events(parse_feed(feed)))


def test_windowed_counts_with_a_watermark_close_windows_once(spark, scratch):
    def at(h, m):
        return datetime.datetime(2026, 3, 2, h, m, tzinfo=UTC)

    schema = "id bigint, timestamp timestamp, event_type string"
    arrivals, target, ck = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ck"

    def start():
        stream = jobs.file_stream(spark, f"{arrivals}/*", schema, max_files_per_trigger=1)
        return jobs.windowed_counts(stream, "timestamp", "event_type", target, ck, allowed_lateness="10 minutes")

    _arrive(spark.createDataFrame([(1, at(10, 0), "view"), (2, at(10, 1), "view")], schema), arrivals, 1)
    start().awaitTermination()
    _arrive(spark.createDataFrame([(3, at(11, 0), "view")], schema), arrivals, 2)
    start().awaitTermination()
    # Made-up late row: older than the watermark once the 11:00 row has been seen.
    _arrive(spark.createDataFrame([(4, at(10, 2), "view"), (5, at(12, 0), "view")], schema), arrivals, 3)
    start().awaitTermination()
    got = sorted((r.window_start, r.events) for r in spark.read.parquet(target).collect())
    assert got[0] == (datetime.datetime(2026, 3, 2, 10, 0), 2)
    assert all(count == 1 for _, count in got[1:])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=3 * 24 * 60), st.sampled_from(["view", "View", None]),
                          st.integers(min_value=0, max_value=2)), min_size=1, max_size=40))
def test_window_upserts_equal_a_batch_count_for_any_arrival_order(spark, events):
    import tempfile

    scratch = tempfile.mkdtemp(prefix="shoreline-windows-")
    base = datetime.datetime(2026, 3, 2, tzinfo=UTC)
    schema = "id bigint, timestamp timestamp, event_type string"
    rows = [(i, base + datetime.timedelta(minutes=m), kind, part) for i, (m, kind, part) in enumerate(events)]
    table = spark.createDataFrame([r[:3] for r in rows], schema)
    for part in range(3):
        chunk = [r[:3] for r in rows if r[3] == part]
        if chunk:
            _arrive(spark.createDataFrame(chunk, schema), f"{scratch}/in", part)
            stream = jobs.file_stream(spark, f"{scratch}/in/*", schema)
            jobs.windowed_counts(stream, "timestamp", "event_type", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    expected = jobs.windowed_counts_of(table, "timestamp", "event_type")
    assert _same(jobs.read_window_counts(spark, f"{scratch}/out"), expected)
