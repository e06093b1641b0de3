"""Recurring catalog loads: every row once, whatever a stopped turn leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from shoreline.plans.schedule import landed_counts, load_new_rows
from shoreline.sources.catalog import ensure_namespace, read_table, table_sink


@pytest.fixture()
def namespace(spark, scratch):
    ensure_namespace(spark, "turns", f"{scratch}/turns.db")
    yield "turns"
    spark.sql("DROP NAMESPACE turns CASCADE")


def counts(spark, table, namespace):
    return tuple(landed_counts(spark, [table], "id", namespace).first())[1:]


def test_turns_add_new_rows_once(spark, scratch, namespace):
    source = spark.range(1, 101).selectExpr("id", "concat('n', id) AS name")
    loaded = [load_new_rows(source.where(f"id <= {upto}"), "id", "people", namespace, f"{scratch}/people") for upto in (0, 40, 40, 100)]
    assert loaded == [0, 40, 0, 60] and counts(spark, "people", namespace) == (100, 100, 100)
    assert sorted(read_table(spark, "people", namespace).select("name").toPandas()["name"]) == sorted(f"n{i}" for i in range(1, 101))


def test_a_turn_that_stopped_is_repeated(spark, scratch, namespace, monkeypatch):
    source = spark.range(1, 101)
    load_new_rows(source.where("id <= 40"), "id", "people", namespace, f"{scratch}/people")
    write, sql = DataFrameWriter.parquet, SparkSession.sql

    def half(writer, path, *args, **kwargs):
        # Only the rows with the largest keys get through before the stop.
        write(source.where("id > 90").write, path)
        raise KeyboardInterrupt

    def stop(session, query, *args, **kwargs):
        if query.startswith("ALTER TABLE"):
            raise KeyboardInterrupt
        return sql(session, query, *args, **kwargs)

    for owner, name, broken in ((DataFrameWriter, "parquet", half), (type(spark), "sql", stop)):
        with monkeypatch.context() as patch:
            patch.setattr(owner, name, broken)
            with pytest.raises(KeyboardInterrupt):
                load_new_rows(source, "id", "people", namespace)
        assert counts(spark, "people", namespace) == (40, 40, 40)
    assert load_new_rows(source, "id", "people", namespace) == 60
    assert counts(spark, "people", namespace) == (100, 100, 100)


def test_tables_without_batches_are_appended_to(spark, scratch, namespace):
    table_sink(spark.range(5), "plain", "append", namespace, location=f"{scratch}/plain")
    assert load_new_rows(spark.range(8), "id", "plain", namespace, f"{scratch}/plain") == 3
    assert counts(spark, "plain", namespace) == (8, 8, 7)
    with pytest.raises(ValueError, match="NULL"):
        load_new_rows(spark.createDataFrame([(None,)], "id long"), "id", "plain", namespace)
