"""Compaction of landed datasets: same rows and mark, fewer files, safe when stopped."""

from __future__ import annotations

import pytest

from shoreline.plans import compact
from shoreline.plans.compact import compact_landed, data_files, replaced_folders
from shoreline.plans.ingest import (
    CommitLog, PathSink, committed_read, deduplicate_landed, incremental_ingest, ingest_history, read_mark, recover_mark,
)
from tests.conftest import rows_of


@pytest.fixture()
def landed(spark, scratch):
    source = spark.range(1, 101).selectExpr("id", "concat('n', id) AS name")
    target, state = f"{scratch}/landed", f"{scratch}/state"
    for upto in range(10, 91, 10):
        incremental_ingest(source.where(f"id <= {upto}").repartition(2), "id", target, state)
    return source, target, state


def test_same_rows_and_mark_in_fewer_files(spark, landed):
    source, target, state = landed
    before = committed_read(spark, target, state)
    files, rows = data_files(before)[0], rows_of(before)
    # A batch that was never committed stays invisible.
    PathSink(target).write(source.where("id > 95"), 10, full=False)
    assert compact_landed(spark, target, state)
    after = committed_read(spark, target, state)
    assert data_files(after)[0] == 1 < files
    assert rows_of(after) == rows and after.columns == ["id", "name"]
    assert read_mark(spark, state) == 90
    assert len(replaced_folders(spark, target, state)) == 9
    assert not compact_landed(spark, target, state)
    run = incremental_ingest(source, "id", target, state)
    assert (run.low, run.rows) == (90, 10)
    assert rows_of(committed_read(spark, target, state)) == rows_of(source)
    assert sum(r["rows"] for r in ingest_history(spark, state).collect()) == 100


def test_a_stopped_compaction_changes_nothing(spark, landed, monkeypatch):
    source, target, state = landed
    rows = rows_of(committed_read(spark, target, state))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(compact.CommitLog, "append", stop)
        with pytest.raises(KeyboardInterrupt):
            compact_landed(spark, target, state)
    assert rows_of(committed_read(spark, target, state)) == rows
    incremental_ingest(source.where("id <= 95"), "id", target, state)
    assert compact_landed(spark, target, state)
    assert rows_of(committed_read(spark, target, state)) == rows_of(source.where("id <= 95"))


def test_repairs_see_compacted_rows_once(spark, landed, scratch):
    source, target, state = landed
    compact_landed(spark, target, state)
    mark = recover_mark(spark, target, "id", f"{scratch}/new-state").first()
    assert tuple(mark) == (90, 90)
    assert committed_read(spark, target, f"{scratch}/new-state").count() == 90
    assert deduplicate_landed(spark, target, "id", f"{scratch}/staging").count() == 90
    assert committed_read(spark, target, state).count() == 90


def test_nothing_landed(spark, scratch):
    assert not compact_landed(spark, f"{scratch}/none", f"{scratch}/state")
    assert CommitLog(spark, f"{scratch}/state").last() is None and replaced_folders(spark, scratch, f"{scratch}/state") == []
