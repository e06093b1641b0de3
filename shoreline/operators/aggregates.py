"""Grouped counts and key/value merges.

All of these are hash aggregations with a partial (map-side) step, so a hot key is
combined inside each task before the shuffle and never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.functions.text import ascii_words


def count_by(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    """Rows per key; keys without rows do not appear."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def max_key(df: DataFrame, key: str):
    """Largest non-NULL key, or None when there is none."""
    return df.agg(F.max(key).alias("m")).first()["m"]


def row_count(df: DataFrame) -> int:
    return df.count()


def is_empty(df: DataFrame) -> bool:
    """Whether the result has no row; stops at the first row found."""
    return df.isEmpty()


def map_reduce(
    df: DataFrame,
    key: Column,
    values: Mapping[str, Column],
    reducer: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Map each row to ``key`` and named ``values`` and merge the values per key.

    The user code is made of ``Column`` expressions, so both steps stay inside the JVM
    and the merge runs as a partial then final aggregation.
    """
    return df.groupBy(key).agg(*[reducer(v).alias(name) for name, v in values.items()])


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, count)``: occurrences of each run of characters between ASCII white space.

    Case, punctuation and non-ASCII characters are kept; NULL text adds nothing.
    """
    tokens = df.select(F.explode(ascii_words(text_col)).alias("word")).where(F.col("word") != F.lit(""))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
