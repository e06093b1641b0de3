"""Customer segment, age histogram and per-occupation figures."""

from __future__ import annotations

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoreline.operators.columns import MissingColumnsError, missing_columns, require_columns
from shoreline.operators.customers import (
    AGE_HISTOGRAM_SQL,
    CUSTOMER_SEGMENT_SQL,
    INCOME_BY_OCCUPATION_SQL,
    PROFILE_COLUMNS,
    age_histogram,
    approx_income_quantiles,
    customer_segment,
    income_by_occupation,
    shopper_clusters,
)
from shoreline.session import load_table
from tests.conftest import assert_matches_sql, assert_no_python, plan_text

PROFILE_SCHEMA = "id bigint, name string, age int, occupation string, income int, owns_car string, phone_number string"


@pytest.fixture(scope="module")
def shoppers(spark, tables_dir):
    return load_table(spark, tables_dir, "shoppers")


def test_segment_matches_reference_sql(shoppers, duck):
    assert_matches_sql(customer_segment(shoppers), duck, CUSTOMER_SEGMENT_SQL)


def test_segment_edge_rows(spark):
    # Made-up profiles, one per edge case of the four tests.
    rows = [
        (1, "a", 40, "businessman", 300000, "yes", "0912345678"),
        (2, "b", 40, "BUSINESSMAN", 400000, "Y", "\t"),
        (3, "c", 40, " businessman", 400000, "yes", "0912"),
        (4, "d", 40, "businessman", 299999, "yes", "0912"),
        (5, "e", 40, "businessman", None, "yes", "0912"),
        (6, "f", 40, "businessman", 400000, "t", "0912"),
        (7, "g", 40, "businessman", 400000, " yes", "0912"),
        (8, "h", 40, "businessman", 400000, "TRUE", "   "),
        (9, "i", 40, "businessman", 400000, "1", None),
        (10, "j", 40, "businessman", 400000, "1", ""),
        (11, "k", 40, "businessman", 400000, None, "0912"),
    ]
    got = customer_segment(spark.createDataFrame(rows, PROFILE_SCHEMA)).orderBy("id").collect()
    assert [r.id for r in got] == [1, 2]
    assert got[1].occupation == "BUSINESSMAN"


def test_missing_columns_are_reported_together_and_sorted(spark, shoppers):
    partial = shoppers.drop("phone_number", "income")
    assert missing_columns(partial, PROFILE_COLUMNS) == ["income", "phone_number"]
    with pytest.raises(MissingColumnsError) as err:
        customer_segment(partial)
    assert "['income', 'phone_number']" in str(err.value)
    assert require_columns(shoppers, PROFILE_COLUMNS) is shoppers


def test_histogram_matches_reference_sql_and_band_order(shoppers, duck):
    hist = age_histogram(shoppers)
    assert_matches_sql(hist, duck, AGE_HISTOGRAM_SQL)
    labels = [r.age_group for r in hist.collect()]
    order = ["<30", "[30,45)", "[45,60)", ">=60", None]
    assert labels == [g for g in order if g in labels]


def test_histogram_of_empty_input_is_typed_and_empty(spark):
    empty = spark.createDataFrame([], PROFILE_SCHEMA)
    hist = age_histogram(empty)
    assert hist.collect() == []
    assert hist.schema.simpleString() == "struct<age_group:string,customer_count:bigint>"


def test_histogram_null_age_is_its_own_band_sorted_last(spark):
    df = spark.createDataFrame([(None,), (70,), (10,), (None,)], "age int")
    assert [tuple(r) for r in age_histogram(df).collect()] == [("<30", 1), (">=60", 1), (None, 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=1200)), max_size=60))
def test_band_counts_sum_to_row_count(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    total = sum(r.customer_count for r in age_histogram(df).collect())
    assert total == len(ages)


def test_income_by_occupation_matches_reference_sql(shoppers, duck):
    assert_matches_sql(income_by_occupation(shoppers), duck, INCOME_BY_OCCUPATION_SQL)


def test_income_total_does_not_overflow(spark):
    rows = [(i, "x", 30, "teacher", 2_147_483_647, "no", None) for i in range(3)]
    got = income_by_occupation(spark.createDataFrame(rows, PROFILE_SCHEMA)).first()
    assert got.total_income == 3 * 2_147_483_647


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_quantiles_lie_within_the_rank_bound(spark, data_root, where):
    shoppers = load_table(spark, os.path.join(data_root, where), "shoppers")
    exact = {}
    for r in shoppers.select("occupation", "income").collect():
        exact.setdefault(r.occupation, []).append(r.income)
    got = {r.occupation: r for r in approx_income_quantiles(shoppers).collect()}
    assert set(got) == set(exact)
    for occupation, incomes in exact.items():
        incomes.sort()
        n = len(incomes)
        for q, value in ((0.5, got[occupation].income_p50), (0.9, got[occupation].income_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(incomes) if v == value]
            assert ranks, (occupation, value)
            slack = 0.01 * n
            assert any(abs(rank - target) <= slack for rank in ranks), (occupation, q, value)


def test_clusters_are_the_nearest_centre_for_every_profile(shoppers):
    import numpy as np

    from shoreline.operators.customers import fit_shopper_clusters

    model = fit_shopper_clusters(shoppers, k=4)
    clusters = shopper_clusters(shoppers, model=model)
    assert clusters.count() == shoppers.count()
    scaler, kmeans = model.stages[1], model.stages[2]
    mean, std = np.array(scaler.mean.toArray()), np.array(scaler.std.toArray())
    centres = np.array([c for c in kmeans.clusterCenters()])
    rows = clusters.collect()
    raw = np.array([[r.age, r.income] for r in rows], dtype=float)
    points = (np.sign(raw) * np.log1p(np.abs(raw)) - mean) / std
    nearest = np.argmin(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert [r.cluster for r in rows] == nearest.tolist()
    assert len(set(nearest.tolist())) > 1


def test_segment_plan_pushes_filters_and_has_no_python(shoppers):
    segment = customer_segment(shoppers)
    plan = plan_text(segment)
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    for pushed_filter in ("GreaterThanOrEqual(income,300000)", "IsNotNull(phone_number)", "IsNotNull(occupation)"):
        assert pushed_filter in pushed
    assert_no_python(segment)
    assert "ReadSchema: struct<age:int>" in plan_text(age_histogram(shoppers))


_tricky_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\t\n\r;\\ÁŸ\u00a0')), max_size=8),
)


def _in_segment(occupation, income, owns_car, phone):
    if occupation is None or income is None or owns_car is None or phone is None:
        return False
    return (occupation.lower() == "businessman" and income >= 300000
            and owns_car.lower() in ("yes", "y", "true", "1") and len(phone.strip(" ")) > 0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["businessman", "BusinessMan", " businessman", "businessman\t",
                                          "busınessman", "teacher", "BUSINESSMAN"])),
    st.one_of(st.none(), st.sampled_from([0, 299_999, 300_000, 300_001, 2_147_483_647])),
    st.one_of(st.none(), st.sampled_from(["yes", "Y", "TRUE", "1", "t", " yes", "no", "", "True"])),
    st.one_of(st.none(), st.sampled_from(["", " ", "   ", "\t", "0912", " 0912 ", "unknown"])),
), min_size=1, max_size=30))
def test_segment_matches_a_direct_rule(spark, profiles):
    rows = [(i, "n", 40, o, inc, car, ph) for i, (o, inc, car, ph) in enumerate(profiles)]
    got = sorted(r.id for r in customer_segment(spark.createDataFrame(rows, PROFILE_SCHEMA)).collect())
    assert got == [r[0] for r in rows if _in_segment(r[3], r[4], r[5], r[6])]
