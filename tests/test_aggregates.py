"""Small aggregation, ordering and column helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoreline.operators.aggregates import count_by, is_empty, map_reduce, max_key, row_count
from shoreline.operators.columns import keys_after, project
from shoreline.operators.ordering import order_by_labels, preview


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(
        [(1, "b", 5), (2, "a", 7), (3, "b", None), (4, None, 2)], "id bigint, k string, v int"
    )


def test_count_by_and_map_reduce(rows):
    assert {r.k: r.n for r in count_by(rows, "k", "n").collect()} == {"a": 1, "b": 2, None: 1}
    merged = map_reduce(rows, F.col("k"), {"top": F.col("v")}, reducer=F.max)
    assert {r.k: r.top for r in merged.collect()} == {"a": 7, "b": 5, None: 2}


def test_max_key_row_count_and_emptiness(spark, rows):
    assert max_key(rows, "id") == 4 and row_count(rows) == 4 and not is_empty(rows)
    empty = rows.where(F.lit(False))
    assert max_key(empty, "id") is None and row_count(empty) == 0 and is_empty(empty)


def test_keys_after_and_project(rows):
    assert [r.id for r in keys_after(rows, "id", 2).orderBy("id").collect()] == [3, 4]
    assert [r.id for r in keys_after(rows, "id", 0, upto=2).orderBy("id").collect()] == [1, 2]
    assert keys_after(rows, "id", None).count() == 4
    assert project(rows, ["v", "id"]).columns == ["v", "id"]


def test_label_order_and_repeatable_preview(rows):
    ordered = [r.k for r in order_by_labels(rows.select("k"), "k", ["b", "a"]).collect()]
    assert ordered[:3] == ["b", "b", "a"] and ordered[3] is None
    assert [r.id for r in preview(rows, 2, order_by=["id"]).collect()] == [1, 2]
    assert preview(rows, 3).count() == 3
