"""Data-quality checks as Spark aggregates.

A suite of null and range checks is evaluated in one aggregation over its table: every
check contributes two conditional counts to the same pass, and the counts are turned
into one result row per check with ``inline``. Splitting by a batch column is the same
aggregation grouped by that column. No check brings data to the driver; only saved
suite definitions (a small configuration table) are read there.

Every check result has the columns ``suite, check, column, row_count, missing_count,
unexpected_count, success``, preceded by the batch column when split.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.operators.columns import require_columns
from shoreline.sources.files import from_rows

NOT_NULL = "not_null"
BETWEEN = "between"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType(), False),
        T.StructField("check", T.StringType(), False),
        T.StructField("column", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("missing_count", T.LongType(), False),
        T.StructField("unexpected_count", T.LongType(), False),
        T.StructField("success", T.BooleanType(), False),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]


@dataclass(frozen=True)
class Check:
    """One expectation on one column. ``between`` bounds are inclusive; None means open."""

    check: str
    column: str
    min_value: float | None = None
    max_value: float | None = None

    def __post_init__(self):
        if self.check not in (NOT_NULL, BETWEEN):
            raise ValueError(f"unknown check {self.check!r}")


def expect_not_null(column: str) -> Check:
    """Fails when the column holds a NULL."""
    return Check(NOT_NULL, column)


def expect_between(column: str, low: float | None = None, high: float | None = None) -> Check:
    """Fails when a non-NULL value lies outside ``[low, high]`` or is NaN; NULL counts as
    missing, never as failing."""
    return Check(BETWEEN, column, low, high)


@dataclass(frozen=True)
class Suite:
    """A named list of checks. Failing checks stay in the suite; they are reported."""

    name: str
    checks: tuple[Check, ...] = field(default_factory=tuple)

    def to_json(self) -> str:
        return json.dumps(
            {
                "suite": self.name,
                "checks": [
                    {"check_name": c.check, "column_name": c.column, "min_value": c.min_value, "max_value": c.max_value}
                    for c in self.checks
                ],
            }
        )

    @staticmethod
    def from_json(text: str) -> Suite:
        data = json.loads(text)
        return Suite(
            data["suite"],
            tuple(Check(c["check_name"], c["column_name"], c.get("min_value"), c.get("max_value")) for c in data["checks"]),
        )


def _bound(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    return value


def load_suite(suites: DataFrame, name: str) -> Suite:
    """Read one suite from a saved-suites table ``(suite, check_name, column_name,
    min_value, max_value)``; copies of a row count once."""
    rows = (
        suites.where(F.col("suite") == F.lit(name))
        .select("check_name", "column_name", "min_value", "max_value")
        .distinct()
        .orderBy("check_name", "column_name", "min_value", "max_value")
        .collect()
    )
    return Suite(name, tuple(Check(r[0], r[1], _bound(r[2]), _bound(r[3])) for r in rows))


def suites_table(spark: SparkSession, suites: Sequence[Suite]) -> DataFrame:
    """Suites as a saveable table with the same columns ``load_suite`` reads."""
    rows = [
        (s.name, c.check, c.column, None if c.min_value is None else float(c.min_value),
         None if c.max_value is None else float(c.max_value))
        for s in suites
        for c in s.checks
    ]
    return from_rows(spark, rows, SUITE_COLUMNS)


SUITE_COLUMNS = "suite string, check_name string, column_name string, min_value double, max_value double"


def save_suites(suites: DataFrame, path: str) -> DataFrame:
    """Save suites in a folder each, replacing saved ones of the same name and no others.

    Returns all saved suites with their declared column types.
    """
    columns = T.StructType.fromDDL(SUITE_COLUMNS)
    rows = suites.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in columns))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("suite").parquet(path)
    return suites.sparkSession.read.schema(columns).parquet(path).select(*columns.names)


def _column(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _literal_bound(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegralType) and float(value).is_integer():
        return F.lit(int(value)).cast("long")
    return F.lit(float(value)).cast("double")


def _comparable(value: Column, dtype: T.DataType) -> tuple[Column, T.DataType]:
    """Timestamps compare as seconds since the epoch and dates as days since it, so that
    numeric bounds apply to them too."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(value.cast("timestamp")) / F.lit(1_000_000.0), T.DoubleType()
    if isinstance(dtype, T.DateType):
        return F.unix_date(value).cast("long"), T.LongType()
    return value, dtype


def _unexpected(c: Check, dtype: T.DataType) -> Column:
    value = _column(c.column)
    if c.check == NOT_NULL:
        return value.isNull()
    floating = isinstance(dtype, (T.FloatType, T.DoubleType))
    value, dtype = _comparable(value, dtype)
    bad = F.lit(False)
    if floating:
        bad = bad | F.isnan(value)
    if c.min_value is not None:
        bad = bad | (value < _literal_bound(c.min_value, dtype))
    if c.max_value is not None:
        bad = bad | (value > _literal_bound(c.max_value, dtype))
    return value.isNotNull() & bad


def _check_counts(df: DataFrame, checks: Sequence[Check]) -> list[Column]:
    require_columns(df, [c.column for c in checks])
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(checks):
        counts.append(F.count_if(_column(c.column).isNull()).alias(f"_m{i}"))
        counts.append(F.count_if(_unexpected(c, types[c.column])).alias(f"_u{i}"))
    return counts


def _result_rows(suite_name: str, checks: Sequence[Check]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(suite_name).alias("suite"),
                    F.lit(c.check).alias("check"),
                    F.lit(c.column).alias("column"),
                    F.col("_rows").alias("row_count"),
                    F.col(f"_m{i}").alias("missing_count"),
                    F.col(f"_u{i}").alias("unexpected_count"),
                )
                for i, c in enumerate(checks)
            ]
        )
    )


def _empty_results(spark: SparkSession, by: T.StructField | None = None) -> DataFrame:
    fields = ([by] if by is not None else []) + list(RESULT_SCHEMA.fields)
    return spark.createDataFrame([], T.StructType(fields))


def validate(df: DataFrame, checks: Sequence[Check], suite_name: str = "") -> DataFrame:
    """One result row per check, from a single aggregation over ``df``."""
    if not checks:
        return _empty_results(df.sparkSession)
    agg = df.agg(*_check_counts(df, checks))
    rows = agg.select(_result_rows(suite_name, checks))
    return rows.withColumn("success", F.col("unexpected_count") == F.lit(0))


def validate_suite(df: DataFrame, suite: Suite) -> DataFrame:
    return validate(df, suite.checks, suite.name)


def validate_by(df: DataFrame, suite: Suite, split_col: str) -> DataFrame:
    """Validate each value of ``split_col`` as its own batch (NULL is a batch too), in
    one grouped aggregation; the batch column leads the result."""
    require_columns(df, [split_col])
    if not suite.checks:
        return _empty_results(df.sparkSession, df.schema[split_col])
    agg = df.groupBy(split_col).agg(*_check_counts(df, suite.checks))
    rows = agg.select(split_col, _result_rows(suite.name, suite.checks))
    return rows.withColumn("success", F.col("unexpected_count") == F.lit(0))


@dataclass(frozen=True)
class Validation:
    """A table, the suite to run on it, and optionally the column that splits batches."""

    df: DataFrame
    suite: Suite
    split_col: str | None = None

    def results(self) -> DataFrame:
        if self.split_col:
            return validate_by(self.df, self.suite, self.split_col)
        return validate_suite(self.df, self.suite)


def all_results(spark: SparkSession, validations: Sequence[Validation]) -> DataFrame:
    """Check rows of every validation in one table with the common result columns."""
    parts = [v.results().select(*RESULT_COLUMNS) for v in validations]
    if not parts:
        return _empty_results(spark)
    return reduce(lambda a, b: a.unionByName(b), parts)


def verdict(results: DataFrame) -> DataFrame:
    """One row ``(checks, failed_checks, success)``; no checks at all is a success."""
    summary = results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("success")).alias("failed_checks"),
    )
    return summary.withColumn("success", F.col("failed_checks") == F.lit(0))


def run_checkpoint(spark: SparkSession, validations: Sequence[Validation], results_path: str | None = None) -> DataFrame:
    """Run several validations and give one verdict. With ``results_path`` every check
    row is first kept there as a table, and the verdict is computed from that table."""
    results = all_results(spark, validations)
    if results_path is not None:
        results.write.mode("overwrite").parquet(results_path)
        results = spark.read.parquet(results_path)
    return verdict(results)


def record_results(results: DataFrame, path: str, run_id: int) -> None:
    """Append one run's check rows, tagged with ``run_id``, to the results table."""
    results.select(F.lit(run_id).cast("long").alias("run_id"), *RESULT_COLUMNS).write.mode("append").parquet(path)


def quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Passed and failed checks per run and suite over all recorded runs."""
    return (
        spark.read.parquet(path)
        .groupBy("run_id", "suite")
        .agg(F.count_if(F.col("success")).alias("passed"), F.count_if(~F.col("success")).alias("failed"))
    )


@dataclass(frozen=True)
class ColumnContract:
    name: str
    dtype: T.DataType
    not_null: bool = False


@dataclass(frozen=True)
class TableContract:
    """What the source database enforced: column types, NOT NULL columns and a key."""

    table: str
    columns: tuple[ColumnContract, ...]
    key: str | None = None


def check_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """``(table_name, check, column, violations, success)`` for one landed table.

    'type' rows come from the schema (1 when the column is absent or typed otherwise);
    'not_null' rows count NULLs; 'unique_key' counts rows minus distinct keys. The counts
    come from one aggregation over the table.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    counts = [F.count(F.lit(1)).alias("_rows")]
    entries: list[tuple[str, str, Column]] = []
    for c in contract.columns:
        type_ok = c.name in present and present[c.name] == c.dtype
        entries.append(("type", c.name, F.lit(0 if type_ok else 1).cast("long")))
    for i, c in enumerate(col for col in contract.columns if col.not_null):
        if c.name in present:
            counts.append(F.count_if(_column(c.name).isNull()).alias(f"_n{i}"))
            entries.append(("not_null", c.name, F.col(f"_n{i}")))
        else:
            entries.append(("not_null", c.name, F.col("_rows")))
    if contract.key is not None:
        if contract.key in present:
            counts.append(F.count_distinct(_column(contract.key)).alias("_keys"))
            entries.append(("unique_key", contract.key, F.col("_rows") - F.col("_keys")))
        else:
            entries.append(("unique_key", contract.key, F.col("_rows")))
    agg = df.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(contract.table).alias("table_name"),
                F.lit(check).alias("check"),
                F.lit(column).alias("column"),
                violations.cast("long").alias("violations"),
            )
            for check, column, violations in entries
        ]
    )
    return agg.select(F.inline(rows)).withColumn("success", F.col("violations") == F.lit(0))
