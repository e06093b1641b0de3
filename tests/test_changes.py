"""Logged profile changes: present state, versions and drift, also in runs and for hot keys."""

from __future__ import annotations

import pytest

from shoreline.operators import changes
from shoreline.plans.ingest import CommitLog, read_mark
from shoreline.plans import merge
from shoreline.plans.merge import merge_changes, merged_copy, start_copy
from shoreline.session import load_table
from tests.conftest import assert_matches_sql, assert_no_python, rows_of


@pytest.fixture(scope="module")
def tables(spark, tables_dir):
    return load_table(spark, tables_dir, "shoppers"), load_table(spark, tables_dir, "shopper_changes")


def test_present_state_and_drift_match_reference_sql(spark, tables_dir, tables, duck):
    assert_matches_sql(changes.apply_changes(*tables), duck, changes.CUSTOMER_MERGE_SQL)
    drift = changes.landed_drift_from_tables(spark, tables_dir)
    assert_matches_sql(drift, duck, changes.LANDED_DRIFT_SQL)
    assert_no_python(drift)


@pytest.mark.parametrize("size", [7, 100, 1_000_000])
def test_history_is_the_same_for_every_range_size(tables, duck, monkeypatch, size):
    monkeypatch.setattr(changes, "CHANGE_RANGE", size)
    assert_matches_sql(changes.customer_history(*tables), duck, changes.CUSTOMER_HISTORY_SQL)


def test_merging_in_runs_equals_merging_at_once(tables, scratch, spark, monkeypatch):
    profiles, log = tables
    target, state = f"{scratch}/landed", f"{scratch}/state"
    start_copy(profiles, target, state)
    cuts = [r[0] for r in log.select("change_id").distinct().orderBy("change_id").collect()]
    assert merge_changes(log.where(log["change_id"] <= cuts[len(cuts) // 3]), target, state)
    seen = rows_of(merged_copy(spark, target, state))
    # A run that stops before its commit leaves files that readers do not see.
    with monkeypatch.context() as stopped:
        stopped.setattr(merge.CommitLog, "append", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            merge_changes(log, target, state)
    assert rows_of(merged_copy(spark, target, state)) == seen
    assert merge_changes(log, target, state) and not merge_changes(log, target, state)
    assert rows_of(merged_copy(spark, target, state)) == rows_of(changes.apply_changes(profiles, log))
    assert read_mark(spark, state) == cuts[-1]


def test_a_copy_from_which_everyone_was_deleted(spark, scratch):
    columns = "id long, name string, age int, occupation string, income int, owns_car string, phone_number string"
    profile = ("Ann", 30, "chef", 5, "yes", None)
    start_copy(spark.createDataFrame([(1, *profile)], columns), f"{scratch}/copy", f"{scratch}/state")
    log = f"change_id long, op string, updated_at timestamp, {columns}"
    gone = spark.createDataFrame([(1, "delete", None, 1, *[None] * 6)], log)
    assert merge_changes(gone, f"{scratch}/copy", f"{scratch}/state")
    assert merged_copy(spark, f"{scratch}/copy", f"{scratch}/state").count() == 0
    back = gone.union(spark.createDataFrame([(2, "insert", None, 1, *profile)], log))
    assert merge_changes(back, f"{scratch}/copy", f"{scratch}/state")
    assert [tuple(r) for r in merged_copy(spark, f"{scratch}/copy", f"{scratch}/state").collect()] == [(1, *profile)]


def test_few_changes_rewrite_few_buckets(tables, scratch, spark):
    profiles, log = tables
    target, state = f"{scratch}/landed", f"{scratch}/state"
    start_copy(profiles, target, state)
    before = CommitLog(spark, state).last().buckets
    few = log.orderBy("change_id", "id").limit(10)
    assert merge_changes(few, target, state)
    after = CommitLog(spark, state).last()
    changed = {b for b in before.keys() | after.buckets.keys() if before.get(b) != after.buckets.get(b)}
    assert 1 <= len(changed) <= 10 and after.rows < profiles.count() / 4
    assert rows_of(merged_copy(spark, target, state)) == rows_of(changes.apply_changes(profiles, few))
