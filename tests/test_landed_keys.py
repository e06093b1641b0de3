"""Loads by a record of landed keys: late rows land once, keys in conflict stay apart."""

from __future__ import annotations

import random

import pytest

from shoreline.plans import landed_keys
from shoreline.plans.ingest import committed_read, read_mark
from shoreline.plans.landed_keys import key_checked_append, late_commit_ingest
from shoreline.sources.storage import list_names
from tests.conftest import rows_of


def test_rows_land_once_in_any_order_of_arrival(spark, scratch):
    keys = [*range(-40, 40), 32_767, 32_768, 32_769, -32_768, -32_769, 10**12]
    arrival = {k: random.Random(k).randrange(4) for k in keys}
    target, state = f"{scratch}/landed", f"{scratch}/state"
    for run in range(5):
        seen = spark.createDataFrame([(k, f"v{k}", run) for k in keys if arrival[k] <= run], "id long, v string, run int")
        assert late_commit_ingest(seen, "id", target, state) == sum(arrival[k] == run for k in keys)
    assert rows_of(committed_read(spark, target, state)) == sorted([(k, f"v{k}", arrival[k]) for k in keys], key=lambda r: tuple((False, str(v)) for v in r))
    # The last run saw nothing new and wrote nothing.
    assert len([n for n in list_names(spark, target) if n.startswith("ingest_batch=")]) == 4
    assert read_mark(spark, state) == 10**12


def test_a_stopped_run_is_repeated(spark, scratch, monkeypatch):
    source = spark.range(100)
    target, state = f"{scratch}/landed", f"{scratch}/state"
    late_commit_ingest(source.where("id % 3 > 0"), "id", target, state)

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("LandedKeys.record", "CommitLog.append"):
        name, method = step.split(".")
        with monkeypatch.context() as patch:
            patch.setattr(getattr(landed_keys, name), method, stop)
            with pytest.raises(KeyboardInterrupt):
                late_commit_ingest(source, "id", target, state)
        assert committed_read(spark, target, state).count() == 66
    assert late_commit_ingest(source, "id", target, state) == 34
    assert rows_of(committed_read(spark, target, state)) == rows_of(source)


def test_appended_keys_are_never_there_twice(spark, scratch):
    target, state = f"{scratch}/landed", f"{scratch}/state"
    late_commit_ingest(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), "id", target, state)
    batch = spark.createDataFrame([(2, "x"), (3, "c"), (4, "d"), (4, "d"), (5, "e"), (2, "y")], "id long, v string")
    done = key_checked_append(batch, "id", target, state, f"{scratch}/aside")
    assert done.rows == 2 and rows_of(done.conflicts) == [(2, 2, True), (4, 2, False)]
    assert rows_of(committed_read(spark, target, state)) == [(1, "a"), (2, "b"), (3, "c"), (5, "e")]
    assert spark.read.parquet(f"{scratch}/aside/*/rows").count() == 4
    again = key_checked_append(batch, "id", target, state, f"{scratch}/aside")
    assert again.rows == 0 and committed_read(spark, target, state).count() == 4
    with pytest.raises(ValueError, match="NULL"):
        key_checked_append(spark.createDataFrame([(None, "x")], "id long, v string"), "id", target, state, scratch)


def test_empty_source_lands_nothing(spark, scratch):
    assert late_commit_ingest(spark.range(0), "id", f"{scratch}/landed", f"{scratch}/state") == 0
    assert list_names(spark, f"{scratch}/landed") == []
