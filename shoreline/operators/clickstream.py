"""Clickstream reports over web events.

Each report is one grouped aggregation with a partial step before the shuffle, so the
crawler account that makes a large share of all rows is combined inside every task and
never lands whole on one executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.clicks import event_kind, referrer_kind, utc_date
from shoreline.session import load_table


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product: all events, then views, clicks, cart additions and purchases."""
    kind = event_kind("event_type")
    return events.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(kind == F.lit("view")).alias("views"),
        F.count_if(kind == F.lit("click")).alias("clicks"),
        F.count_if(kind == F.lit("add_to_cart")).alias("add_to_carts"),
        F.count_if(kind == F.lit("purchase")).alias("purchases"),
    )


def referrer_conversion(events: DataFrame) -> DataFrame:
    """Events, purchases and purchase share per kind of referrer."""
    grouped = events.groupBy(referrer_kind("referrer").alias("referrer_kind")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(event_kind("event_type") == F.lit("purchase")).alias("purchases"),
    )
    return grouped.withColumn("purchase_share", F.col("purchases").cast("double") / F.col("events"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct users and all events per UTC calendar date."""
    return events.groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_distinct_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC date and event type.

    Each group keeps a DataSketches HLL sketch of 2^lg_config_k buckets (relative
    standard error 1.04 / sqrt(2^k), 0.8% at the default; small groups are counted
    exactly), built per task and merged after the shuffle instead of shuffling every
    distinct user. The sketch is an object aggregate, so it avoids the wide row buffer
    that the built-in HyperLogLog++ needs at this accuracy.
    """
    return events.groupBy(utc_date("timestamp").alias("event_date"), "event_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("estimated_users")
    )


def distinct_user_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC date and event type, a mergeable HLL sketch of the users (binary), to be
    stored once and rolled up to any coarser grouping without rescanning the events."""
    return events.groupBy(utc_date("timestamp").alias("event_date"), "event_type").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("users_sketch")
    )


def rollup_distinct_users(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """Estimated distinct users per ``by`` grouping from stored sketches: the sketches
    are unioned (a user seen on several days or event types counts once)."""
    return sketches.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("estimated_users")
    )


def event_mix(events: DataFrame) -> DataFrame:
    """Rows per (event_type, device, browser) exactly as stored."""
    return events.groupBy("event_type", "device", "browser").agg(F.count(F.lit(1)).alias("events"))


def events_per_user(events: DataFrame) -> DataFrame:
    """Per user: event count and first and last event time."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def top_products_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products of each UTC day, ties broken by product id.

    Purchases are first counted per (day, product) with a partial aggregation; the rank
    filter lets Spark keep only the top ``k`` rows per day inside each task before the
    shuffle by day, so a day's full product list is never gathered in one task.
    """
    purchases = (
        events.where(event_kind("event_type") == F.lit("purchase"))
        .groupBy(utc_date("timestamp").alias("event_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    by_day = Window.partitionBy("event_date").orderBy(F.col("purchases").desc(), F.col("product_id"))
    ranked = purchases.withColumn("rank", F.row_number().over(by_day))
    return ranked.where(F.col("rank") <= F.lit(k)).select("event_date", "rank", "product_id", "purchases")


def device_conversion(events: DataFrame) -> DataFrame:
    """Per device family (trimmed, lower-cased): events, purchases, distinct purchasing
    users and the purchase share."""
    purchase = event_kind("event_type") == F.lit("purchase")
    grouped = events.groupBy(F.lower(F.trim(F.col("device"))).alias("device")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.count_distinct(F.when(purchase, F.col("user_id"))).alias("purchasing_users"),
    )
    return grouped.withColumn("purchase_share", F.col("purchases").cast("double") / F.col("events"))


def late_events(events: DataFrame, key: str = "id", time_col: str = "timestamp", bucket_keys: int = 1 << 20) -> DataFrame:
    """Per UTC day: rows, rows whose time is older than the previous row's in key order,
    and how much older (largest and mean, in seconds).

    "Previous in key order" needs no global sort: keys are cut into ranges of
    ``bucket_keys`` consecutive values, each range is ordered on its own (at most
    ``bucket_keys`` rows for a unique key), and the first row of a range takes the last
    time of the nearest earlier range from a table of one row per range.
    """
    k = F.col(key)
    bucketed = events.where(k.isNotNull() & F.col(time_col).isNotNull()).select(
        k.alias("k"), F.col(time_col).alias("ts"), F.floor(k / F.lit(bucket_keys)).alias("bucket")
    )
    ends = bucketed.groupBy("bucket").agg(F.max_by("ts", "k").alias("last_ts"))
    # One row per key range, so ordering this small table in a single task is cheap.
    ends = ends.select("bucket", F.lag("last_ts").over(Window.orderBy("bucket")).alias("before_bucket"))
    within = Window.partitionBy("bucket").orderBy("k")
    previous = bucketed.withColumn("prev_ts", F.lag("ts").over(within)).join(ends, "bucket")
    previous = previous.withColumn("prev_ts", F.coalesce("prev_ts", "before_bucket"))
    # Lateness is summed in whole microseconds, so the mean does not depend on the order
    # in which tasks add it up.
    lateness_us = F.unix_micros(F.col("prev_ts")) - F.unix_micros(F.col("ts"))
    late = F.col("prev_ts").isNotNull() & (F.col("ts") < F.col("prev_ts"))
    daily = previous.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max(F.when(late, lateness_us)).alias("max_us"),
        F.sum(F.when(late, lateness_us)).alias("sum_us"),
    )
    return daily.select(
        "event_date", "events", "late_events",
        (F.col("max_us") / F.lit(1_000_000.0)).alias("max_lateness_seconds"),
        (F.try_divide(F.col("sum_us").cast("double"), F.col("late_events")) / F.lit(1_000_000.0))
        .alias("mean_lateness_seconds"),
    )


# Reference SQL over web_events, for tests.
LATE_EVENTS_SQL = """
WITH ordered AS (
  SELECT "timestamp" AS ts, lag("timestamp") OVER (ORDER BY id) AS prev_ts FROM web_events
), flagged AS (
  SELECT ts, prev_ts IS NOT NULL AND ts < prev_ts AS late, epoch_us(prev_ts) - epoch_us(ts) AS lateness_us
  FROM ordered
), daily AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
         CAST(count(*) AS BIGINT) AS events,
         CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_events,
         max(CASE WHEN late THEN lateness_us END) AS max_us,
         sum(CASE WHEN late THEN lateness_us END) AS sum_us
  FROM flagged
  GROUP BY 1
)
SELECT event_date, events, late_events,
       CAST(max_us AS DOUBLE) / 1000000.0 AS max_lateness_seconds,
       CAST(sum_us AS DOUBLE) / late_events / 1000000.0 AS mean_lateness_seconds
FROM daily
"""

TOP_PRODUCTS_DAILY_SQL = """
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, purchases
FROM (
  SELECT event_date, product_id, purchases,
         row_number() OVER (PARTITION BY event_date ORDER BY purchases DESC, product_id) AS rank
  FROM (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, product_id, CAST(count(*) AS BIGINT) AS purchases
    FROM web_events
    WHERE lower(trim(event_type, ' ')) = 'purchase'
    GROUP BY 1, 2
  ) counted
) ranked
WHERE rank <= 10
"""

DEVICE_CONVERSION_SQL = """
SELECT lower(trim(device, ' ')) AS device,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'purchase') AS BIGINT) AS purchases,
       CAST(count(DISTINCT CASE WHEN lower(trim(event_type, ' ')) = 'purchase' THEN user_id END) AS BIGINT)
         AS purchasing_users,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'purchase') AS DOUBLE) / count(*) AS purchase_share
FROM web_events
GROUP BY 1
"""

PRODUCT_FUNNEL_SQL = """
SELECT product_id,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'add_to_cart') AS BIGINT) AS add_to_carts,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'purchase') AS BIGINT) AS purchases
FROM web_events
GROUP BY product_id
"""

REFERRER_CONVERSION_SQL = """
SELECT referrer_kind,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'purchase') AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'purchase') AS DOUBLE) / count(*) AS purchase_share
FROM (
  SELECT event_type,
         CASE WHEN referrer = '' THEN 'none'
              WHEN referrer = '/' THEN 'home'
              WHEN starts_with(referrer, '/search') THEN 'search'
              WHEN starts_with(referrer, '/category/') THEN 'category'
              WHEN starts_with(referrer, '/promo/') THEN 'promotion'
              WHEN starts_with(referrer, 'http://') OR starts_with(referrer, 'https://') THEN 'external'
              ELSE 'other' END AS referrer_kind
  FROM web_events
) kinds
GROUP BY referrer_kind
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS events
FROM web_events
GROUP BY 1
"""

EVENT_MIX_SQL = """
SELECT event_type, device, browser, CAST(count(*) AS BIGINT) AS events
FROM web_events
GROUP BY event_type, device, browser
"""

EVENTS_PER_USER_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS events,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM web_events
GROUP BY user_id
"""


def product_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_funnel(load_table(spark, tables_dir, "web_events"))


def referrer_conversion_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrer_conversion(load_table(spark, tables_dir, "web_events"))


def daily_active_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(load_table(spark, tables_dir, "web_events"))


def approx_distinct_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_users(load_table(spark, tables_dir, "web_events"))


def event_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_mix(load_table(spark, tables_dir, "web_events"))


def events_per_user_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_per_user(load_table(spark, tables_dir, "web_events"))


def top_products_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_daily(load_table(spark, tables_dir, "web_events"))


def device_conversion_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_conversion(load_table(spark, tables_dir, "web_events"))


def late_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_events(load_table(spark, tables_dir, "web_events"))
