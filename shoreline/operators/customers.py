"""Customer profile analytics: the segment, age bands and per-occupation figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.bands import AGE_BAND_EDGES, AGE_BAND_LABELS, bucketize
from shoreline.functions.predicates import (
    TRUTHY_TOKENS,
    all_of,
    at_least,
    equals_ignore_case,
    is_truthy,
    non_blank,
    to_int,
)
from shoreline.operators.aggregates import map_reduce
from shoreline.operators.columns import require_columns
from shoreline.operators.ordering import order_by_labels
from shoreline.session import load_table

PROFILE_COLUMNS = ("id", "name", "age", "occupation", "income", "owns_car", "phone_number")


def segment_predicates(
    occupation: str = "businessman",
    min_income: int = 300_000,
    car_tokens: Sequence[str] = TRUTHY_TOKENS,
) -> list[Column]:
    """The segment's tests: occupation (case-insensitive, untrimmed), income at least
    ``min_income``, a car answer in ``car_tokens`` and a phone number that is not blank.
    Range tests stay on bare columns so Parquet can push them down."""
    return [
        at_least("income", min_income),
        F.col("phone_number").isNotNull(),
        equals_ignore_case("occupation", occupation),
        is_truthy("owns_car", car_tokens),
        non_blank("phone_number"),
    ]


def customer_segment(profiles: DataFrame, predicates: Sequence[Column] | None = None) -> DataFrame:
    """Profiles passing every predicate, with the seven profile columns unchanged.

    Raises ``MissingColumnsError`` naming all missing profile columns, before any read.
    """
    require_columns(profiles, PROFILE_COLUMNS)
    tests = segment_predicates() if predicates is None else predicates
    return profiles.where(all_of(tests)).select(*PROFILE_COLUMNS)


def age_histogram(
    profiles: DataFrame,
    edges: Sequence = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
) -> DataFrame:
    """``(age_group, customer_count)`` over all rows, in band order, NULL age last.

    Empty bands are absent. Ages are truncated to whole numbers first.
    """
    require_columns(profiles, ["age"])
    banded = profiles.select(bucketize(to_int("age"), edges, labels).alias("age_group"))
    counts = banded.groupBy("age_group").agg(F.count(F.lit(1)).alias("customer_count"))
    return order_by_labels(counts, "age_group", labels)


def income_by_occupation(profiles: DataFrame) -> DataFrame:
    """``(occupation, shoppers, total_income)``: rows and 64-bit income total per
    occupation exactly as stored, as a key/value map and a merge by sum."""
    merged = map_reduce(
        profiles,
        F.col("occupation"),
        {"shoppers": F.lit(1).cast("long"), "total_income": F.col("income").cast("long")},
    )
    return merged.select(
        "occupation", "shoppers", F.coalesce(F.col("total_income"), F.lit(0).cast("long")).alias("total_income")
    )


def approx_income_quantiles(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile income per occupation from a mergeable sketch.

    The rank error is at most ``n / accuracy`` per group, which is exact below
    ``accuracy`` rows; the sketch is built per task and merged, never sorting a group.
    """
    q = F.percentile_approx(F.col("income"), [0.5, 0.9], accuracy)
    return (
        profiles.groupBy("occupation")
        .agg(q.alias("q"))
        .select("occupation", F.col("q")[0].cast("int").alias("income_p50"), F.col("q")[1].cast("int").alias("income_p90"))
    )


def _signed_log(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def _cluster_features(profiles: DataFrame) -> DataFrame:
    """Age and income on a logarithmic scale, where mistyped, very large values lie near the
    others instead of pulling a centre to themselves."""
    return profiles.select("id", "age", "income", _signed_log("age").alias("f_age"), _signed_log("income").alias("f_income"))


def fit_shopper_clusters(profiles: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 30):
    """Fit standardised k-means on the logarithms of age and income over every profile that
    has both. Returns the fitted pipeline: assembler, scaler, k-means.

    k-means passes over its input once per iteration, so the two-number feature vectors
    are persisted (memory, then disk) for the fit instead of re-reading the profiles each
    time, and released afterwards.
    """
    from pyspark import StorageLevel
    from pyspark.ml import PipelineModel
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    assembler = VectorAssembler(inputCols=["f_age", "f_income"], outputCol="raw", handleInvalid="skip")
    assembled = assembler.transform(_cluster_features(profiles)).select("raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    features = scaler.transform(assembled).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    finally:
        features.unpersist()
    return PipelineModel(stages=[assembler, scaler, kmeans])


def shopper_clusters(profiles: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 30, model=None) -> DataFrame:
    """Assign each profile to one of ``k`` clusters learned from age and income.

    Features are standardised so that income does not drown age. The model is fitted on
    all complete profiles, then every row is scored; rows with a NULL feature get a NULL
    cluster. Returns ``(id, age, income, cluster)``. Fitting and scoring are Spark ML jobs
    over the whole table (k-means|| initialisation, distributed Lloyd iterations).
    """
    fitted = model or fit_shopper_clusters(profiles, k, seed, max_iter)
    features = _cluster_features(profiles)
    complete = F.col("f_age").isNotNull() & F.col("f_income").isNotNull()
    scored = fitted.transform(features.where(complete))
    unscored = features.where(~complete).withColumn("cluster", F.lit(None).cast("int"))
    return scored.select("id", "age", "income", F.col("cluster").cast("int")).unionByName(
        unscored.select("id", "age", "income", "cluster")
    )


# Reference SQL over the shoppers table, for tests.
CUSTOMER_SEGMENT_SQL = """
SELECT id, name, age, occupation, income, owns_car, phone_number
FROM shoppers
WHERE lower(occupation) = 'businessman'
  AND income >= 300000
  AND lower(owns_car) IN ('yes', 'y', 'true', '1')
  AND phone_number IS NOT NULL
  AND length(trim(phone_number, ' ')) > 0
"""

AGE_HISTOGRAM_SQL = """
SELECT age_group, CAST(count(*) AS BIGINT) AS customer_count
FROM (
  SELECT CASE WHEN age IS NULL THEN NULL
              WHEN age < 30 THEN '<30'
              WHEN age < 45 THEN '[30,45)'
              WHEN age < 60 THEN '[45,60)'
              ELSE '>=60' END AS age_group
  FROM shoppers
) banded
GROUP BY age_group
"""

INCOME_BY_OCCUPATION_SQL = """
SELECT occupation,
       CAST(count(*) AS BIGINT) AS shoppers,
       CAST(coalesce(sum(CAST(income AS BIGINT)), 0) AS BIGINT) AS total_income
FROM shoppers
GROUP BY occupation
"""


def customer_segment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segment(load_table(spark, tables_dir, "shoppers"))


def income_by_occupation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_by_occupation(load_table(spark, tables_dir, "shoppers"))


def approx_income_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_income_quantiles(load_table(spark, tables_dir, "shoppers"))


def shopper_clusters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopper_clusters(load_table(spark, tables_dir, "shoppers"))
