"""Snapshot and incremental ingest: each source row lands once, whatever the run sequence."""

from __future__ import annotations

import datetime
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoreline.operators.quality import Suite, expect_between, expect_not_null
from shoreline.plans.ingest import (
    BATCH_COLUMN,
    Commit,
    CommitLog,
    InvalidMarkError,
    PathSink,
    TableSink,
    committed_read,
    date_slice,
    deduplicate_landed,
    incremental_ingest,
    parse_mark,
    partitioned_snapshot_ingest,
    read_mark_file,
    recover_mark,
    snapshot_ingest,
)
from shoreline.session import load_table
from shoreline.sources.catalog import ensure_namespace, read_table, table_sink
from shoreline.sources.files import parquet_append, parquet_overwrite
from shoreline.sources.storage import write_text_atomically
from tests.conftest import plan_text

SCHEMA = "id bigint, name string"


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def _source(spark, ids):
    return spark.createDataFrame([(i, f"n{i}") for i in ids], SCHEMA)


def _landed(spark, scratch):
    return rows_of(committed_read(spark, f"{scratch}/landed", f"{scratch}/state"))


def test_runs_land_each_row_once_and_the_mark_follows(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    first = incremental_ingest(_source(spark, range(0, 10)), "id", landed, state)
    assert first.full_load and first.rows == 10 and first.high == 9
    again = incremental_ingest(_source(spark, range(0, 10)), "id", landed, state)
    assert not again.published and again.rows == 0
    assert CommitLog(spark, state).last() == Commit(1, 9, 10)
    incremental_ingest(_source(spark, range(0, 25)), "id", landed, state)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(25)]
    assert CommitLog(spark, state).last().mark == 24


def test_mark_zero_is_a_mark_and_the_key_equal_to_it_is_not_loaded(spark, scratch):
    state = f"{scratch}/state"
    CommitLog(spark, state).append(Commit(1, 0, 1))
    run = incremental_ingest(_source(spark, [0, 1, 2]), "id", f"{scratch}/landed", state)
    assert not run.full_load and run.rows == 2
    assert rows_of(spark.read.parquet(f"{scratch}/landed").drop(BATCH_COLUMN)) == [(1, "n1"), (2, "n2")]


def test_a_mark_that_is_not_an_integer_stops_before_any_read(spark, scratch):
    state = f"{scratch}/state"
    os.makedirs(f"{state}/shard-{0:012d}")
    with open(f"{state}/shard-{0:012d}/commit-{1:020d}.json", "w") as fh:
        fh.write('{"batch": 1, "mark": "abc", "rows": 3}')

    class Untouchable:
        @property
        def sparkSession(self):
            return spark

        def __getattr__(self, name):
            raise AssertionError("the source was read")

    with pytest.raises(InvalidMarkError):
        incremental_ingest(Untouchable(), "id", f"{scratch}/landed", state)


def test_mark_text_parsing(spark, scratch):
    assert parse_mark(None) is None and parse_mark("") is None and parse_mark(" \n") is None
    assert parse_mark("0") == 0 and parse_mark(" 42\n") == 42
    with pytest.raises(InvalidMarkError):
        parse_mark("4.5")
    write_text_atomically(spark, f"{scratch}/mark.txt", "17\n")
    assert read_mark_file(spark, f"{scratch}/mark.txt") == 17
    assert read_mark_file(spark, f"{scratch}/absent.txt") is None


def test_null_and_missing_keys_are_rejected(spark, scratch):
    nulls = spark.createDataFrame([(1, "a"), (None, "b")], SCHEMA)
    with pytest.raises(ValueError):
        incremental_ingest(nulls, "id", f"{scratch}/landed", f"{scratch}/state")
    with pytest.raises(ValueError):
        incremental_ingest(nulls.drop("id"), "id", f"{scratch}/landed", f"{scratch}/state")
    with pytest.raises(TypeError):
        incremental_ingest(nulls.select(F.col("name").alias("id")), "id", f"{scratch}/landed", f"{scratch}/state")


def test_a_rerun_after_a_stop_before_the_commit_lands_no_row_twice(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    incremental_ingest(_source(spark, range(5)), "id", landed, state)
    # The interrupted run: batch 2 written, its commit never made.
    PathSink(landed).write(_source(spark, range(5, 9)), 2, full=False)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(5)]
    incremental_ingest(_source(spark, range(12)), "id", landed, state)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(12)]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), max_size=4))
def test_any_split_into_deltas_lands_the_same_rows_as_one_load(spark, cuts):
    import tempfile

    scratch = tempfile.mkdtemp(prefix="shoreline-split-")
    ids = list(range(0, 40, 3))
    for cut in sorted(cuts) + [None]:
        shown = ids if cut is None else [i for i in ids if i <= cut]
        incremental_ingest(_source(spark, shown), "id", f"{scratch}/landed", f"{scratch}/state")
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in ids]


def test_delta_filter_reaches_the_parquet_scan(spark, scratch):
    src_path = f"{scratch}/src"
    _source(spark, range(100)).write.parquet(src_path)
    delta = spark.read.parquet(src_path).where(F.col("id") > 50)
    assert "GreaterThan(id,50)" in plan_text(delta)


def test_validated_batch_failure_publishes_nothing_and_keeps_the_mark(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    suite = Suite("s", (expect_not_null("name"), expect_between("id", 0, 100)))
    ok = incremental_ingest(_source(spark, range(5)), "id", landed, state, suite=suite, staging_path=f"{scratch}/st")
    assert ok.published
    bad = _source(spark, range(5)).unionByName(spark.createDataFrame([(7, None)], SCHEMA))
    run = incremental_ingest(bad, "id", landed, state, suite=suite, staging_path=f"{scratch}/st")
    assert not run.published
    assert {r.column: r.success for r in run.results.collect()} == {"name": False, "id": True}
    assert CommitLog(spark, state).last().mark == 4
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(5)]


def test_recover_mark_from_landed_data(spark, scratch):
    landed = f"{scratch}/landed"
    incremental_ingest(_source(spark, range(8)), "id", landed, f"{scratch}/state")
    got = recover_mark(spark, landed, "id", f"{scratch}/new_state").first()
    assert (got.mark, got.landed_rows) == (7, 8)
    run = incremental_ingest(_source(spark, range(11)), "id", landed, f"{scratch}/new_state")
    assert run.rows == 3
    empty = f"{scratch}/empty"
    spark.createDataFrame([], SCHEMA).write.parquet(empty)
    nothing = recover_mark(spark, empty, "id", f"{scratch}/other").first()
    assert (nothing.mark, nothing.landed_rows) == (None, 0)
    assert CommitLog(spark, f"{scratch}/other").last() is None


def test_landed_dedup_repairs_a_doubled_batch(spark, scratch):
    landed = f"{scratch}/landed"
    parquet_overwrite(_source(spark, range(6)), landed)
    parquet_append(_source(spark, range(3, 6)), landed)
    repaired = deduplicate_landed(spark, landed, "id", f"{scratch}/staging")
    assert rows_of(repaired) == [(i, f"n{i}") for i in range(6)]
    assert os.listdir(f"{scratch}/staging") == []


def test_snapshot_replaces_an_older_copy_even_when_empty(spark, scratch):
    target = f"{scratch}/copy"
    parquet_overwrite(_source(spark, range(3)), target)
    assert rows_of(snapshot_ingest(_source(spark, [10]), target)) == [(10, "n10")]
    assert snapshot_ingest(spark.createDataFrame([], SCHEMA), target).count() == 0
    assert spark.read.parquet(target).columns == ["id", "name"]


def test_partitioned_snapshot_by_utc_date(spark, scratch):
    utc = datetime.timezone.utc
    rows = [
        (1, datetime.datetime(2026, 3, 2, 23, 59, 59, tzinfo=utc)),
        (2, datetime.datetime(2026, 3, 3, 0, 0, tzinfo=utc)),
        (3, datetime.datetime(2026, 2, 27, 12, 0, tzinfo=utc)),  # late row
    ]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp")
    back = partitioned_snapshot_ingest(df, f"{scratch}/events")
    assert {r.id: r.event_date for r in back.collect()} == {
        1: datetime.date(2026, 3, 2), 2: datetime.date(2026, 3, 3), 3: datetime.date(2026, 2, 27)
    }
    folders = sorted(n for n in os.listdir(f"{scratch}/events") if n.startswith("event_date="))
    assert folders == ["event_date=2026-02-27", "event_date=2026-03-02", "event_date=2026-03-03"]
    one_day = date_slice(spark, f"{scratch}/events", datetime.date(2026, 3, 3))
    assert [r.id for r in one_day.collect()] == [2]
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(one_day)


def test_catalog_sink_overwrite_and_append(spark, scratch):
    ensure_namespace(spark, "raw", f"{scratch}/raw.db")
    table_sink(_source(spark, range(4)), "people", "overwrite", "raw", location=f"{scratch}/people")
    table_sink(_source(spark, range(2, 4)), "people", "append", "raw", location=f"{scratch}/people")
    assert rows_of(read_table(spark, "people", "raw")) == sorted(
        [(i, f"n{i}") for i in range(4)] + [(i, f"n{i}") for i in range(2, 4)]
    )
    with pytest.raises(ValueError):
        table_sink(_source(spark, [1]), "bad;name", "append", "raw")


def test_catalog_incremental_ingest(spark, scratch):
    ensure_namespace(spark, "raw", f"{scratch}/raw.db")
    sink = TableSink("increments", "raw", location=f"{scratch}/increments")
    for shown in (range(5), range(5), range(9)):
        incremental_ingest(_source(spark, shown), "id", sink, f"{scratch}/state")
    assert rows_of(read_table(spark, "increments", "raw")) == [(i, f"n{i}") for i in range(9)]
    assert CommitLog(spark, f"{scratch}/state").last().mark == 8


def test_shared_tables_land_whole(spark, tables_dir, scratch):
    shoppers = load_table(spark, tables_dir, "shoppers")
    incremental_ingest(shoppers, "id", f"{scratch}/landed", f"{scratch}/state")
    back = committed_read(spark, f"{scratch}/landed", f"{scratch}/state")
    assert back.exceptAll(shoppers).count() == 0 and shoppers.exceptAll(back).count() == 0


def test_first_load_reads_the_source_once(spark, scratch, monkeypatch):
    from shoreline.plans import ingest

    def probe(*_):
        raise AssertionError("the source was probed")

    landed, state = f"{scratch}/landed", f"{scratch}/state"
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "key_bounds", probe)
        assert not incremental_ingest(_source(spark, []), "id", landed, state).published
        first = incremental_ingest(_source(spark, range(1, 8)), "id", landed, state)
    assert first.full_load and first.published and (first.rows, first.high) == (7, 7)
    assert ingest.read_mark(spark, state) == 7
    assert committed_read(spark, landed, state).count() == 7


def test_first_load_with_null_keys_leaves_no_rows(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    with pytest.raises(ValueError):
        incremental_ingest(spark.createDataFrame([(1, "a"), (None, "b")], SCHEMA), "id", landed, state)
    incremental_ingest(_source(spark, range(3)), "id", landed, state)
    assert committed_read(spark, landed, state).count() == 3


def test_from_rows_repeats_rows_on_the_executors(spark):
    from shoreline.sources.files import from_rows

    # Made-up sample people, as in a storage round-trip check.
    people = [(1, "An ", 30, "Hà Nội"), (2, "Binh", 41, None)]
    df = from_rows(spark, people, "id bigint, name string, age bigint, city string", repeat=3)
    assert df.count() == 6
    assert sorted(set(tuple(r) for r in df.collect())) == people
    assert from_rows(spark, people, "id bigint, name string, age bigint, city string", repeat=0).count() == 0


def test_a_delta_with_null_keys_is_refused_and_stays_invisible(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    incremental_ingest(_source(spark, range(3)), "id", landed, state)
    with_nulls = _source(spark, range(6)).unionByName(spark.createDataFrame([(None, "x")], SCHEMA))
    with pytest.raises(ValueError):
        incremental_ingest(with_nulls, "id", landed, state)
    assert CommitLog(spark, state).last() == Commit(1, 2, 3)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(3)]
    incremental_ingest(_source(spark, range(6)), "id", landed, state)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(6)]


def test_ingest_history_lists_each_committed_batch(spark, scratch):
    from shoreline.plans.ingest import ingest_history

    landed, state = f"{scratch}/landed", f"{scratch}/state"
    assert ingest_history(spark, state).count() == 0
    for shown in (range(4), range(4), range(9)):
        incremental_ingest(_source(spark, shown), "id", landed, state)
    assert rows_of(ingest_history(spark, state)) == [(1, 3, 4), (2, 8, 5)]


def test_commit_log_shards_keep_the_latest_findable(spark, scratch):
    log = CommitLog(spark, f"{scratch}/state")
    for batch in (1, 999, 1000, 1001, 2500):
        log.append(Commit(batch, batch * 10, 1))
    assert log.last() == Commit(2500, 25000, 1)
    assert sorted(os.listdir(f"{scratch}/state")) == [f"shard-{n:012d}" for n in (0, 1, 2)]


@settings(max_examples=6, deadline=None)
@given(st.sets(st.integers(min_value=-50, max_value=50), min_size=1, max_size=20),
       st.lists(st.integers(min_value=-50, max_value=50), max_size=3))
def test_int_keys_with_negative_values_land_once(spark, ids, cuts):
    import tempfile

    scratch = tempfile.mkdtemp(prefix="shoreline-int-keys-")
    source = spark.createDataFrame([(i, f"n{i}") for i in sorted(ids)], "id int, name string")
    for cut in sorted(cuts) + [None]:
        shown = source if cut is None else source.where(F.col("id") <= cut)
        incremental_ingest(shown, "id", f"{scratch}/landed", f"{scratch}/state")
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in sorted(ids)]
    assert CommitLog(spark, f"{scratch}/state").last().mark == max(ids)


def test_runs_after_a_repair_keep_every_landed_row(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    incremental_ingest(_source(spark, range(50)), "id", landed, state)
    incremental_ingest(_source(spark, range(80)), "id", landed, state)
    deduplicate_landed(spark, landed, "id", f"{scratch}/staging")
    incremental_ingest(_source(spark, range(100)), "id", landed, state)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(100)]


def test_a_flat_copy_continues_incrementally_after_recovery(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    parquet_overwrite(_source(spark, range(80)), landed)
    recover_mark(spark, landed, "id", state)
    assert len(_landed(spark, scratch)) == 80
    incremental_ingest(_source(spark, range(100)), "id", landed, state)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(100)]


def test_an_emptied_commit_record_is_recovered(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    incremental_ingest(_source(spark, range(5)), "id", landed, state)
    record = f"{state}/shard-{0:012d}/commit-{1:020d}.json"
    open(record, "w").close()
    hidden = f"{os.path.dirname(record)}/.{os.path.basename(record)}.crc"
    if os.path.exists(hidden):
        os.remove(hidden)
    recover_mark(spark, landed, "id", state)
    incremental_ingest(_source(spark, range(9)), "id", landed, state)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(9)]


def test_a_refused_batch_never_becomes_visible(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    incremental_ingest(_source(spark, range(5)), "id", landed, state)
    bad = _source(spark, range(8)).union(spark.createDataFrame([(None, "no key")], SCHEMA))
    with pytest.raises(ValueError):
        incremental_ingest(bad, "id", landed, state)
    recover_mark(spark, landed, "id", state)
    assert _landed(spark, scratch) == [(i, f"n{i}") for i in range(5)]


def test_a_column_added_at_the_source_is_read_back(spark, scratch):
    landed, state = f"{scratch}/landed", f"{scratch}/state"
    incremental_ingest(_source(spark, range(2)), "id", landed, state)
    incremental_ingest(_source(spark, range(3)).withColumn("city", F.lit("Bonn")), "id", landed, state)
    assert _landed(spark, scratch) == [(0, "n0", None), (1, "n1", None), (2, "n2", "Bonn")]


def test_an_empty_first_load_reads_as_an_empty_table(spark, scratch):
    source = spark.range(5).selectExpr("id", "'a' AS name")
    target, state = f"{scratch}/landed", f"{scratch}/state"
    for _ in range(2):
        assert incremental_ingest(source.where("false"), "id", target, state).rows == 0
        landed = committed_read(spark, target, state)
        assert landed.columns == ["id", "name"] and landed.count() == 0
    assert incremental_ingest(source, "id", target, state).rows == 5
    assert committed_read(spark, target, state).count() == 5
