"""Column expressions: predicates, bands, labels and dates on hand-made edge rows."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoreline.functions import (
    AGE_BAND_EDGES,
    AGE_BAND_LABELS,
    bucketize,
    equals_ignore_case,
    is_truthy,
    label_rank,
    non_blank,
    to_int,
    trimmed_length,
)


def test_age_bands_are_left_closed(spark):
    ages = spark.createDataFrame([(a,) for a in (29, 30, 44, 45, 59, 60, -1, 999, None)], "age int")
    got = ages.select("age", bucketize("age", AGE_BAND_EDGES, AGE_BAND_LABELS).alias("band")).collect()
    assert {r.age: r.band for r in got} == {
        29: "<30", 30: "[30,45)", 44: "[30,45)", 45: "[45,60)", 59: "[45,60)", 60: ">=60",
        -1: "<30", 999: ">=60", None: None,
    }


def test_fractional_age_is_truncated_before_banding(spark):
    ages = spark.createDataFrame([(29.9,), (-0.5,), (30.0,)], "age double")
    got = [r[0] for r in ages.select(bucketize(to_int("age"), AGE_BAND_EDGES, AGE_BAND_LABELS)).collect()]
    assert got == ["<30", "<30", "[30,45)"]


def test_label_rank_puts_unknown_and_null_last(spark):
    labels = spark.createDataFrame([("<30",), (">=60",), ("other",), (None,)], "g string")
    got = [r[0] for r in labels.select(label_rank("g", AGE_BAND_LABELS)).collect()]
    assert got == [1, 4, 5, 5]


def test_occupation_match_ignores_case_but_not_spaces_or_lookalikes(spark):
    # Made-up spellings of the occupation, including a dotless-i look-alike.
    values = ["businessman", "BUSINESSMAN", "BusinessMan", " businessman", "businessman\t", "busınessman", None]
    df = spark.createDataFrame([(v,) for v in values], "o string")
    got = [r[0] for r in df.select(equals_ignore_case("o", "businessman")).collect()]
    assert got == [True, True, True, False, False, False, None]


def test_truthy_tokens_are_exact_after_lower_casing(spark):
    values = ["yes", "Y", "TRUE", "1", "t", " yes", "no", "", None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(F.coalesce(is_truthy("c"), F.lit(False))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


def test_non_blank_trims_spaces_only(spark):
    values = [None, "", "   ", "\t", " 0912 ", "unknown"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(F.coalesce(non_blank("p"), F.lit(False))).collect()]
    assert got == [False, False, False, True, True, True]
    assert [r[0] for r in df.select(trimmed_length("p")).collect()] == [None, 0, 0, 1, 4, 7]


def _band(age):
    if age is None:
        return None
    if age < 30:
        return "<30"
    if age < 45:
        return "[30,45)"
    if age < 60:
        return "[45,60)"
    return ">=60"


def _kind(ref):
    if ref == "":
        return "none"
    if ref == "/":
        return "home"
    for prefix, kind in (("/search", "search"), ("/category/", "category"), ("/promo/", "promotion")):
        if ref.startswith(prefix):
            return kind
    if ref.startswith(("http://", "https://")):
        return "external"
    return "other"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-10**6, max_value=10**6)), min_size=1, max_size=40))
def test_bands_match_a_direct_rule(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(bucketize("age", AGE_BAND_EDGES, AGE_BAND_LABELS)).collect()]
    assert got == [_band(a) for a in ages]
