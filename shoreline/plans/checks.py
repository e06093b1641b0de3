"""Validation runs over the landed tables with the saved suites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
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
    save_suites,
    suites_table,
    validate,
    validate_by,
    validate_suite,
)
from shoreline.session import load_table, run_folder

# The source database's declarations for the landed tables.
SHOPPERS_CONTRACT = TableContract(
    "shoppers",
    (
        ColumnContract("id", T.LongType(), True),
        ColumnContract("name", T.StringType(), True),
        ColumnContract("age", T.IntegerType(), True),
        ColumnContract("occupation", T.StringType(), True),
        ColumnContract("income", T.IntegerType(), True),
        ColumnContract("owns_car", T.StringType(), True),
        ColumnContract("phone_number", T.StringType(), False),
    ),
    key="id",
)
WEB_EVENTS_CONTRACT = TableContract(
    "web_events",
    (
        ColumnContract("id", T.LongType(), True),
        ColumnContract("timestamp", T.TimestampType(), True),
        *(
            ColumnContract(name, T.StringType(), True)
            for name in ("user_id", "event_type", "page_url", "referrer", "device", "browser", "ip", "product_id")
        ),
    ),
    key="id",
)
RESIDENTS_CONTRACT = TableContract(
    "residents",
    (
        ColumnContract("id", T.LongType(), True),
        ColumnContract("name", T.StringType(), True),
        ColumnContract("age", T.LongType(), True),
        ColumnContract("city", T.StringType(), False),
    ),
    key="id",
)


def _suite(spark: SparkSession, tables_dir: str, name: str):
    return load_suite(load_table(spark, tables_dir, "check_suites"), name)


def save_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved suites, with the landing suite of web events replaced by one check for each
    column that the source declares NOT NULL."""
    path = f"{run_folder(spark, 'save_suite')}/suites"
    save_suites(load_table(spark, tables_dir, "check_suites"), path)
    declared = [expect_not_null(c.name) for c in WEB_EVENTS_CONTRACT.columns if c.not_null]
    return save_suites(suites_table(spark, [Suite("web_events_landing", tuple(declared))]), path)


def expect_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = load_table(spark, tables_dir, "trips")
    return validate(trips, [expect_not_null("pickup_datetime"), expect_not_null("passenger_count")])


def expect_between_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = load_table(spark, tables_dir, "trips")
    return validate(trips, [expect_between("congestion_surcharge", 0, 1000)])


def validate_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_suite(load_table(spark, tables_dir, "trips"), _suite(spark, tables_dir, "trips_taxi"))


def validate_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_by(load_table(spark, tables_dir, "trips"), _suite(spark, tables_dir, "trips_taxi"), "vendor_id")


def landing_validations(spark: SparkSession, tables_dir: str) -> list[Validation]:
    """Trips per vendor with the taxi suite, shoppers and web events with their landing
    suites."""
    return [
        Validation(load_table(spark, tables_dir, "trips"), _suite(spark, tables_dir, "trips_taxi"), "vendor_id"),
        Validation(load_table(spark, tables_dir, "shoppers"), _suite(spark, tables_dir, "shoppers_landing")),
        Validation(load_table(spark, tables_dir, "web_events"), _suite(spark, tables_dir, "web_events_landing")),
    ]


def run_checkpoint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    results_path = f"{run_folder(spark, 'run_checkpoint')}/results"
    return run_checkpoint(spark, landing_validations(spark, tables_dir), results_path)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three recorded runs: trips with the taxi suite, shoppers with its landing suite,
    then trips again; summarised per run and suite."""
    path = f"{run_folder(spark, 'quality_report')}/results"
    trips = load_table(spark, tables_dir, "trips")
    shoppers = load_table(spark, tables_dir, "shoppers")
    taxi = _suite(spark, tables_dir, "trips_taxi")
    landing = _suite(spark, tables_dir, "shoppers_landing")
    record_results(validate_suite(trips, taxi), path, 1)
    record_results(validate_suite(shoppers, landing), path, 2)
    record_results(validate_suite(trips, taxi), path, 3)
    return quality_report(spark, path)


def check_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [
        check_contract(load_table(spark, tables_dir, contract.table), contract)
        for contract in (SHOPPERS_CONTRACT, WEB_EVENTS_CONTRACT, RESIDENTS_CONTRACT)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL over the trips and check_suites tables, for tests.
EXPECT_NOT_NULL_SQL = """
SELECT '' AS suite, 'not_null' AS "check", c AS "column",
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS missing_count,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS unexpected_count,
       count(*) FILTER (WHERE v IS NULL) = 0 AS success
FROM (
  SELECT 'pickup_datetime' AS c, CAST(pickup_datetime AS VARCHAR) AS v FROM trips
  UNION ALL
  SELECT 'passenger_count' AS c, CAST(passenger_count AS VARCHAR) AS v FROM trips
) t
GROUP BY c
"""

EXPECT_BETWEEN_SQL = """
SELECT '' AS suite, 'between' AS "check", 'congestion_surcharge' AS "column",
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE congestion_surcharge IS NULL) AS BIGINT) AS missing_count,
       CAST(count(*) FILTER (WHERE isnan(congestion_surcharge) OR congestion_surcharge < 0
                                   OR congestion_surcharge > 1000) AS BIGINT) AS unexpected_count,
       count(*) FILTER (WHERE isnan(congestion_surcharge) OR congestion_surcharge < 0
                              OR congestion_surcharge > 1000) = 0 AS success
FROM trips
"""

_TRIPS_CHECK_VALUES = """
  SELECT t.vendor_id, s.suite, s.check_name, s.column_name, s.min_value, s.max_value,
         CASE s.column_name WHEN 'pickup_datetime' THEN CASE WHEN t.pickup_datetime IS NULL THEN NULL ELSE 0.0 END
                            WHEN 'passenger_count' THEN CAST(t.passenger_count AS DOUBLE)
                            WHEN 'congestion_surcharge' THEN t.congestion_surcharge END AS v
  FROM trips t CROSS JOIN (SELECT DISTINCT * FROM check_suites WHERE suite = 'trips_taxi') s
"""

_CHECK_COUNTS = """
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS missing_count,
       CAST(count(*) FILTER (WHERE CASE WHEN check_name = 'not_null' THEN v IS NULL
                                        ELSE v IS NOT NULL AND (isnan(v) OR v < coalesce(min_value, '-inf'::DOUBLE)
                                                                OR v > coalesce(max_value, 'inf'::DOUBLE)) END)
            AS BIGINT) AS unexpected_count
"""

VALIDATE_SUITE_SQL = f"""
SELECT suite, check_name AS "check", column_name AS "column", row_count, missing_count, unexpected_count,
       unexpected_count = 0 AS success
FROM (
  SELECT suite, check_name, column_name, {_CHECK_COUNTS}
  FROM ({_TRIPS_CHECK_VALUES}) x
  GROUP BY suite, check_name, column_name
) agg
"""

VALIDATE_BY_SQL = f"""
SELECT vendor_id, suite, check_name AS "check", column_name AS "column", row_count, missing_count,
       unexpected_count, unexpected_count = 0 AS success
FROM (
  SELECT vendor_id, suite, check_name, column_name, {_CHECK_COUNTS}
  FROM ({_TRIPS_CHECK_VALUES}) x
  GROUP BY vendor_id, suite, check_name, column_name
) agg
"""

QUALITY_REPORT_SQL = """
WITH trips_checks AS (
  SELECT count(*) FILTER (WHERE pickup_datetime IS NULL) = 0 AS ok FROM trips
  UNION ALL SELECT count(*) FILTER (WHERE passenger_count IS NULL) = 0 FROM trips
  UNION ALL SELECT count(*) FILTER (WHERE isnan(congestion_surcharge) OR congestion_surcharge < 0
                                           OR congestion_surcharge > 1000) = 0 FROM trips
), shopper_checks AS (
  SELECT count(*) FILTER (WHERE id IS NULL) = 0 AS ok FROM shoppers
  UNION ALL SELECT count(*) FILTER (WHERE phone_number IS NULL) = 0 FROM shoppers
  UNION ALL SELECT count(*) FILTER (WHERE age < 0 OR age > 120) = 0 FROM shoppers
  UNION ALL SELECT count(*) FILTER (WHERE income < 0 OR income > 10000000) = 0 FROM shoppers
)
SELECT CAST(r AS BIGINT) AS run_id, suite, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed
FROM (
  SELECT 1 AS r, 'trips_taxi' AS suite, ok FROM trips_checks
  UNION ALL SELECT 2, 'shoppers_landing', ok FROM shopper_checks
  UNION ALL SELECT 3, 'trips_taxi', ok FROM trips_checks
) runs
GROUP BY r, suite
"""


def _contract_sql() -> str:
    parts = []
    for contract in (SHOPPERS_CONTRACT, WEB_EVENTS_CONTRACT, RESIDENTS_CONTRACT):
        t = contract.table
        for c in contract.columns:
            parts.append(f"SELECT '{t}' AS table_name, 'type' AS \"check\", '{c.name}' AS \"column\", "
                         f"CAST(0 AS BIGINT) AS violations")
        for c in contract.columns:
            if c.not_null:
                parts.append(f"SELECT '{t}', 'not_null', '{c.name}', "
                             f"CAST(count(*) FILTER (WHERE \"{c.name}\" IS NULL) AS BIGINT) FROM {t}")
        parts.append(f"SELECT '{t}', 'unique_key', '{contract.key}', "
                     f"CAST(count(*) - count(DISTINCT \"{contract.key}\") AS BIGINT) FROM {t}")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, \"check\", \"column\", violations, violations = 0 AS success FROM (\n{body}\n) c"


# The landed tables carry their declared types, so every 'type' row holds 0 violations.
CHECK_CONTRACT_SQL = _contract_sql()

RUN_CHECKPOINT_SQL = """
WITH per_vendor AS (
  SELECT vendor_id,
         count(*) FILTER (WHERE pickup_datetime IS NULL) = 0 AS pickup_ok,
         count(*) FILTER (WHERE passenger_count IS NULL) = 0 AS passengers_ok,
         count(*) FILTER (WHERE isnan(congestion_surcharge) OR congestion_surcharge < 0
                                OR congestion_surcharge > 1000) = 0 AS surcharge_ok
  FROM trips GROUP BY vendor_id
), checks AS (
  SELECT pickup_ok AS ok FROM per_vendor
  UNION ALL SELECT passengers_ok FROM per_vendor
  UNION ALL SELECT surcharge_ok FROM per_vendor
  UNION ALL SELECT count(*) FILTER (WHERE id IS NULL) = 0 FROM shoppers
  UNION ALL SELECT count(*) FILTER (WHERE phone_number IS NULL) = 0 FROM shoppers
  UNION ALL SELECT count(*) FILTER (WHERE age < 0 OR age > 120) = 0 FROM shoppers
  UNION ALL SELECT count(*) FILTER (WHERE income < 0 OR income > 10000000) = 0 FROM shoppers
  UNION ALL SELECT count(*) FILTER (WHERE user_id IS NULL) = 0 FROM web_events
  UNION ALL SELECT count(*) FILTER (WHERE "timestamp" IS NULL) = 0 FROM web_events
  UNION ALL SELECT count(*) FILTER (WHERE id < 1) = 0 FROM web_events
)
SELECT CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed_checks,
       count(*) FILTER (WHERE NOT ok) = 0 AS success
FROM checks
"""

SAVE_SUITE_SQL = """
SELECT suite, check_name, column_name, min_value, max_value FROM check_suites WHERE suite <> 'web_events_landing'
UNION ALL
SELECT 'web_events_landing', 'not_null', unnest(['id', 'timestamp', 'user_id', 'event_type', 'page_url', 'referrer', 'device',
                                                 'browser', 'ip', 'product_id']), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
"""
