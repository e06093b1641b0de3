"""Column guards and projections. These inspect only the schema and run no Spark job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` is sorted."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"Missing required columns: {missing}")


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from ``df``, matched exactly and case-sensitively, sorted."""
    present = set(df.columns)
    return sorted(set(required) - present)


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise one error naming every missing column."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def missing_columns_table(spark: SparkSession, df: DataFrame, required: Iterable[str]) -> DataFrame:
    """The missing names as a one-column table ``missing_column``, in ascending order."""
    schema = T.StructType([T.StructField("missing_column", T.StringType(), False)])
    names = missing_columns(df, required)
    return spark.createDataFrame([(n,) for n in names], schema).orderBy("missing_column")


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order, values unchanged."""
    columns = list(columns)
    require_columns(df, columns)
    return df.select(*columns)


def keys_after(df: DataFrame, key: str, mark=None, upto=None) -> DataFrame:
    """Rows with ``key > mark`` (all rows when there is no mark) and ``key <= upto``.

    Written as a plain comparison on the bare column so that Parquet and JDBC scans
    receive it as a pushed filter.
    """
    out = df
    if mark is not None:
        out = out.where(F.col(key) > F.lit(mark))
    if upto is not None:
        out = out.where(F.col(key) <= F.lit(upto))
    return out
