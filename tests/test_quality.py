"""Data-quality checks, suites, verdicts, reports, contracts and validated publishing."""

from __future__ import annotations

import math
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from shoreline.operators.quality import (
    ColumnContract,
    Suite,
    TableContract,
    Validation,
    check_contract,
    expect_between,
    expect_not_null,
    load_suite,
    quality_report,
    record_results,
    run_checkpoint,
    suites_table,
    validate,
    validate_by,
    validate_suite,
)
from shoreline.plans.checks import (
    CHECK_CONTRACT_SQL,
    EXPECT_BETWEEN_SQL,
    EXPECT_NOT_NULL_SQL,
    QUALITY_REPORT_SQL,
    RUN_CHECKPOINT_SQL,
    VALIDATE_BY_SQL,
    VALIDATE_SUITE_SQL,
    check_contract_job,
    landing_validations,
    quality_report_job,
)
from shoreline.plans.validated import validated_write
from shoreline.session import load_table
from tests.conftest import assert_matches_sql, plan_text


@pytest.fixture(scope="module")
def trips(spark, tables_dir):
    return load_table(spark, tables_dir, "trips")


@pytest.fixture(scope="module")
def taxi(spark, tables_dir):
    return load_suite(load_table(spark, tables_dir, "check_suites"), "trips_taxi")


def test_expectations_match_reference_sql(trips, duck):
    assert_matches_sql(
        validate(trips, [expect_not_null("pickup_datetime"), expect_not_null("passenger_count")]), duck,
        EXPECT_NOT_NULL_SQL,
    )
    assert_matches_sql(validate(trips, [expect_between("congestion_surcharge", 0, 1000)]), duck, EXPECT_BETWEEN_SQL)


def test_suite_and_batches_match_reference_sql(trips, taxi, duck):
    assert_matches_sql(validate_suite(trips, taxi), duck, VALIDATE_SUITE_SQL)
    by_vendor = validate_by(trips, taxi, "vendor_id")
    assert_matches_sql(by_vendor, duck, VALIDATE_BY_SQL)
    total = trips.count()
    for check in taxi.checks:
        rows = [r.row_count for r in by_vendor.collect() if r.column == check.column]
        assert sum(rows) == total


def test_a_suite_is_one_scan(trips, taxi):
    plan = plan_text(validate_suite(trips, taxi))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_between_counts_nan_as_unexpected_and_null_as_missing(spark):
    values = [0.0, 1000.0, -0.01, 1000.01, math.nan, None, 500.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = validate(df, [expect_between("x", 0, 1000)]).first()
    assert (r.row_count, r.missing_count, r.unexpected_count, r.success) == (7, 1, 3, False)
    open_top = validate(df, [expect_between("x", 0, None)]).first()
    assert open_top.unexpected_count == 2  # -0.01 and NaN
    nulls_only = validate(spark.createDataFrame([(None,)], "x double"), [expect_between("x", 0, 1)]).first()
    assert nulls_only.success and nulls_only.missing_count == 1


def test_integer_bounds_compare_exactly(spark):
    df = spark.createDataFrame([(1,), (0,), (9_007_199_254_740_993,)], "id bigint")
    r = validate(df, [expect_between("id", 1, 9_007_199_254_740_992)]).first()
    assert r.unexpected_count == 2


def test_suite_round_trips_through_json_and_table(spark):
    suite = Suite("s", (expect_not_null("a"), expect_between("b", None, 3.5)))
    assert Suite.from_json(suite.to_json()) == suite
    assert load_suite(suites_table(spark, [suite]), "s") == Suite("s", tuple(sorted(suite.checks, key=lambda c: (c.check, c.column))))


def test_failing_checks_stay_in_the_suite(trips, taxi):
    results = validate_suite(trips, taxi).collect()
    assert len(results) == len(taxi.checks)
    assert any(not r.success for r in results)


def test_checkpoint_verdict(spark, tables_dir, duck, scratch):
    verdict = run_checkpoint(spark, landing_validations(spark, tables_dir), os.path.join(scratch, "results"))
    assert_matches_sql(verdict, duck, RUN_CHECKPOINT_SQL)
    kept = spark.read.parquet(os.path.join(scratch, "results"))
    assert kept.count() == verdict.first().checks
    empty = run_checkpoint(spark, []).first()
    assert (empty.checks, empty.failed_checks, empty.success) == (0, 0, True)


def test_quality_report_keeps_earlier_runs(spark, tables_dir, duck, trips, taxi, scratch):
    assert_matches_sql(quality_report_job(spark, tables_dir), duck, QUALITY_REPORT_SQL)
    path = os.path.join(scratch, "results")
    record_results(validate_suite(trips, taxi), path, 7)
    record_results(validate_suite(trips, taxi), path, 8)
    report = {r.run_id: (r.passed, r.failed) for r in quality_report(spark, path).collect()}
    assert report[7] == report[8]


def test_contract_checks_match_reference_sql(spark, tables_dir, duck):
    assert_matches_sql(check_contract_job(spark, tables_dir), duck, CHECK_CONTRACT_SQL)


def test_residents_contract_checks_every_column_but_the_city(spark, tables_dir):
    got = {(r["check"], r["column"]) for r in check_contract_job(spark, tables_dir).where("table_name = 'residents'").collect()}
    assert got == {("type", "id"), ("type", "name"), ("type", "age"), ("type", "city"),
                   ("not_null", "id"), ("not_null", "name"), ("not_null", "age"), ("unique_key", "id")}


def test_contract_reports_wrong_types_missing_columns_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "c")], "id bigint, name string")
    contract = TableContract(
        "t",
        (ColumnContract("id", T.IntegerType(), True), ColumnContract("name", T.StringType(), True),
         ColumnContract("gone", T.StringType(), True)),
        key="id",
    )
    got = {(r.check, r.column): r.violations for r in check_contract(df, contract).collect()}
    assert got == {
        ("type", "id"): 1, ("type", "name"): 0, ("type", "gone"): 1,
        ("not_null", "id"): 1, ("not_null", "name"): 1, ("not_null", "gone"): 3,
        ("unique_key", "id"): 2,
    }


def test_validated_write_publishes_only_on_success(spark, trips, taxi, scratch, duck):
    target = os.path.join(scratch, "target")
    spark.createDataFrame([(1,)], "old int").write.parquet(target)
    failed = validated_write(trips, taxi, target, os.path.join(scratch, "staging1"))
    assert not failed.published
    assert_matches_sql(failed.results, duck, VALIDATE_SUITE_SQL)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(1,)]
    passing = Suite("ok", (expect_not_null("vendor_id"),))
    clean = trips.where("vendor_id IS NOT NULL")
    done = validated_write(clean, passing, target, os.path.join(scratch, "staging2"))
    assert done.published
    assert spark.read.parquet(target).exceptAll(clean).count() == 0
    assert clean.exceptAll(spark.read.parquet(target)).count() == 0


def test_validations_with_batches_and_without_mix(spark, trips, taxi):
    both = [Validation(trips, taxi, "vendor_id"), Validation(trips, taxi)]
    verdict = run_checkpoint(spark, both).first()
    vendors = trips.select("vendor_id").distinct().count()
    assert verdict.checks == len(taxi.checks) * (vendors + 1)


def test_numeric_bounds_on_time_columns(spark):
    import datetime

    utc = datetime.timezone.utc
    rows = [(datetime.datetime(1970, 1, 1, 0, 0, 10, tzinfo=utc), datetime.date(1970, 1, 3)),
            (datetime.datetime(1970, 1, 1, 0, 1, tzinfo=utc), datetime.date(1970, 1, 1)),
            (None, None)]
    df = spark.createDataFrame(rows, "ts timestamp, d date")
    got = {r.column: (r.missing_count, r.unexpected_count)
           for r in validate(df, [expect_between("ts", 0, 30), expect_between("d", 1, None)]).collect()}
    assert got == {"ts": (1, 1), "d": (1, 1)}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32)), max_size=30),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
)
def test_check_counts_match_a_direct_count(spark, values, low, high):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    got = {r.check: (r.row_count, r.missing_count, r.unexpected_count, r.success)
           for r in validate(df, [expect_not_null("x"), expect_between("x", low, high)]).collect()}
    missing = sum(v is None for v in values)
    out_of_range = sum(
        1 for v in values
        if v is not None and (math.isnan(v) or (low is not None and v < low) or (high is not None and v > high))
    )
    assert got["not_null"] == (len(values), missing, missing, missing == 0)
    assert got["between"] == (len(values), missing, out_of_range, out_of_range == 0)


def test_checks_on_columns_whose_names_hold_dots_and_spaces(spark):
    df = spark.createDataFrame([(1, None), (None, 5)], "`a.b` int, `c d` int")
    got = {r.column: r.missing_count for r in validate(df, [expect_not_null("a.b"), expect_between("c d", 0, 3)]).collect()}
    assert got == {"a.b": 1, "c d": 1}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
                          st.one_of(st.none(), st.sampled_from(["a", "b"]))), max_size=25))
def test_contract_counts_match_a_direct_count(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, name string")
    contract = TableContract("t", (ColumnContract("id", T.LongType(), True), ColumnContract("name", T.StringType(), True)),
                             key="id")
    got = {(r.check, r.column): r.violations for r in check_contract(df, contract).collect()}
    distinct_keys = len({i for i, _ in rows if i is not None})
    assert got[("unique_key", "id")] == len(rows) - distinct_keys
    assert got[("not_null", "id")] == sum(i is None for i, _ in rows)
    assert got[("not_null", "name")] == sum(n is None for _, n in rows)
    assert got[("type", "id")] == 0 and got[("type", "name")] == 0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=3)),
                          st.one_of(st.none(), st.floats(min_value=-5, max_value=5))), max_size=25))
def test_batches_match_a_direct_grouping(spark, rows):
    df = spark.createDataFrame(rows, "vendor_id int, x double")
    suite = Suite("s", (expect_between("x", 0, 2),))
    got = {r.vendor_id: (r.row_count, r.missing_count, r.unexpected_count) for r in validate_by(df, suite, "vendor_id").collect()}
    expected = {}
    for vendor, x in rows:
        n, m, u = expected.get(vendor, (0, 0, 0))
        expected[vendor] = (n + 1, m + (x is None), u + (x is not None and not 0 <= x <= 2))
    assert got == expected
