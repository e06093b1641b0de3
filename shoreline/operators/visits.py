"""What happens within sessions, and across a user's weeks: reports over the clickstream.

Sessions are found from per-user time slots (see ``sessions``), so the raw rows of a user
are never sorted in one task. Each report keeps in a slot just what it needs of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.clicks import MICROS_PER_DAY, event_kind, referrer_kind
from shoreline.operators.sessions import number_sessions, time_slot
from shoreline.session import load_table

# Percent-codes that decode to well-formed UTF-8, by the character's number of bytes.
_NEXT = "%[89AB][0-9A-F]"
PERCENT_CHARACTER = "(?i)" + "|".join([
    "%[0-7][0-9A-F]",
    f"%(?:C[2-9A-F]|D[0-9A-F]){_NEXT}",
    f"%E0%[AB][0-9A-F]{_NEXT}|%ED%[89][0-9A-F]{_NEXT}|%E[1-9A-CEF]{_NEXT}{_NEXT}",
    f"%F0%[9AB][0-9A-F]{_NEXT}{_NEXT}|%F4%8[0-9A-F]{_NEXT}{_NEXT}|%F[1-3]{_NEXT}{_NEXT}{_NEXT}",
])
SEARCH_TERM = r"^/search\?(?:[^#]*?&)??q=([^&#]*)"


def _slots(events: DataFrame, *more: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows combined by user, time slot and ``keys``, with ``more`` aggregates."""
    return events.groupBy(F.col("user_id").alias("user"), time_slot("timestamp").alias("slot"), *keys).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), *more
    )


def session_attribution(events: DataFrame) -> DataFrame:
    """Sessions and their purchases per kind of referrer that opened the session.

    Purchases count for the session's first row, whatever referrer they carry themselves.
    """
    purchases = F.count_if(event_kind("event_type") == "purchase").alias("purchases")
    opening = F.min(F.struct("timestamp", "id", referrer_kind("referrer").alias("kind"))).alias("opening")
    sessions = number_sessions(_slots(events, purchases, opening)).groupBy("user", "session").agg(
        F.min("opening")["kind"].alias("referrer_kind"), F.sum("purchases").alias("purchases")
    )
    counts = sessions.groupBy("referrer_kind").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("purchases") > 0).alias("purchasing_sessions"),
        F.sum("purchases").alias("purchases"),
    )
    return counts.withColumn("purchase_rate", F.col("purchasing_sessions") / F.col("sessions"))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Products that a user put in the cart and did not buy then or later.

    One aggregation over the cart and purchase rows; a purchase at the very time of the last
    addition counts as bought.
    """
    kind = event_kind("event_type")
    added = F.when(F.col("kind") == "add_to_cart", F.col("timestamp"))
    bought = F.when(F.col("kind") == "purchase", F.col("timestamp"))
    pairs = (
        events.select("user_id", "product_id", "timestamp", kind.alias("kind")).where(F.col("kind").isin("add_to_cart", "purchase"))
        .groupBy("user_id", "product_id")
        .agg(F.max(added).alias("last_added"), F.count(added).alias("additions"), F.max(bought).alias("last_bought"))
    )
    left = F.col("last_bought").isNull() | (F.col("last_bought") < F.col("last_added"))
    return pairs.where((F.col("additions") > 0) & left).select("user_id", "product_id", "last_added", "additions")


def search_term(page_url: str) -> Column:
    """What was searched for, from the page's address; NULL when it is no search.

    Plus signs are spaces and percent-codes are decoded; a value with codes that are broken
    or not UTF-8 stays as written.
    """
    value = F.when(F.col(page_url).rlike(SEARCH_TERM), F.regexp_extract(page_url, SEARCH_TERM, 1))
    broken = F.regexp_replace(value, PERCENT_CHARACTER, "").contains("%")
    return F.when(broken, value).otherwise(F.try_url_decode(value))


def search_conversion(events: DataFrame) -> DataFrame:
    """Searches and searching users per term, and how many a purchase followed in the session.

    Sessions are reduced to their last purchase, which each search in them is compared with.
    """
    when = F.struct("timestamp", "id")
    bought = F.max(F.when(event_kind("event_type") == "purchase", when)).alias("bought")
    slots = number_sessions(_slots(events, bought))
    last = slots.groupBy("user", "session").agg(F.max("bought").alias("last_bought")).where("last_bought is not null")
    last = slots.select("user", "slot", "session").join(last, ["user", "session"]).select("user", "slot", "last_bought")
    searches = events.select(
        F.col("user_id").alias("user"), time_slot("timestamp").alias("slot"), when.alias("at"), search_term("page_url").alias("term")
    ).where("term is not null")
    counts = searches.join(last, ["user", "slot"], "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user").alias("users"),
        F.count_if(F.col("at") < F.col("last_bought")).alias("purchased_searches"),
    )
    return counts.withColumn("purchase_rate", F.col("purchased_searches") / F.col("searches"))


def user_retention(events: DataFrame) -> DataFrame:
    """Per week in which users first came: how many of them were active in each week since.

    Weeks begin on Monday, 00:00 UTC. A user's rows are reduced to the set of active weeks.
    """
    # Day 0 of the epoch is a Thursday, three days after its week's Monday.
    week = F.floor((F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_DAY)) + 3) / 7)
    users = events.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    counts = active.groupBy("first", (F.col("week") - F.col("first")).cast("int").alias("week_number")).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_from_unix_date((F.col("first") * 7 - 3).cast("int")).alias("cohort_week"), "week_number", "active_users",
        cohort.alias("cohort_users"), (F.col("active_users") / cohort).alias("retention"),
    )


def visit_reconciliation(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Sessions found by inactivity beside the visits that the site counted in them.

    ``visits`` names the ``visit_id`` of each ``event_id``. A session agrees with the site when
    all its events lie in one visit and no other session has events of that visit.
    """
    known = visits.where("visit_id is not null").select(F.col("event_id").alias("id"), "visit_id")
    parts = _slots(events.select("id", "user_id", "timestamp").join(known, "id", "left"), F.count(F.lit(1)).alias("n"), keys=("visit_id",))
    parts = number_sessions(parts).groupBy("user", "session", "visit_id").agg(F.min("first_ts").alias("first_ts"), F.sum("n").alias("n"))
    tracked = parts.where("visit_id is not null").select("user", "session", "visit_id")
    spread = tracked.groupBy("visit_id").agg(F.count(F.lit(1)).alias("sessions")).where("sessions > 1")
    split = tracked.join(spread, "visit_id").select("user", "session", F.lit(True).alias("split")).distinct()
    sessions = parts.groupBy("user", "session").agg(
        F.min("first_ts").alias("session_start"), F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("visit_id").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("tracked_events"),
        F.count("visit_id").alias("visits"),
    )
    agrees = (F.col("tracked_events") == F.col("events")) & (F.col("visits") == 1) & F.col("split").isNull()
    return sessions.join(split, ["user", "session"], "left").select(
        F.col("user").alias("user_id"), "session_start", "events", "tracked_events", "visits", agrees.alias("agrees")
    )


def session_attribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_attribution(load_table(spark, tables_dir, "web_events"))


def cart_abandonment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_abandonment(load_table(spark, tables_dir, "web_events"))


def search_conversion_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_conversion(load_table(spark, tables_dir, "web_events"))


def user_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(load_table(spark, tables_dir, "web_events"))


def visit_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_reconciliation(load_table(spark, tables_dir, "web_events"), load_table(spark, tables_dir, "event_visits"))


# Reference SQL, for tests: every row numbered with its session, row by row.
NUMBERED = """
WITH ordered AS (
  SELECT *, "timestamp" AS ts, lower(trim(event_type, ' ')) AS kind,
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", id) AS prev_ts
  FROM web_events
), numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)"""

SESSION_ATTRIBUTION_SQL = f"""{NUMBERED}, sessions AS (
  SELECT first(referrer ORDER BY ts, id) AS r, count(*) FILTER (WHERE kind = 'purchase') AS bought
  FROM numbered GROUP BY user_id, session
)
SELECT CASE WHEN r = '' THEN 'none' WHEN r = '/' THEN 'home' WHEN r LIKE '/search%' THEN 'search'
            WHEN r LIKE '/category/%' THEN 'category' WHEN r LIKE '/promo/%' THEN 'promotion'
            WHEN r LIKE 'http://%' OR r LIKE 'https://%' THEN 'external' ELSE 'other' END AS referrer_kind,
       count(*) AS sessions, count(*) FILTER (WHERE bought > 0) AS purchasing_sessions,
       CAST(sum(bought) AS BIGINT) AS purchases, count(*) FILTER (WHERE bought > 0) / count(*) AS purchase_rate
FROM sessions GROUP BY 1
"""

CART_ABANDONMENT_SQL = """
WITH e AS (SELECT *, lower(trim(event_type, ' ')) AS kind FROM web_events), added AS (
  SELECT user_id, product_id, max("timestamp") AS last_added, count(*) AS additions
  FROM e WHERE kind = 'add_to_cart' GROUP BY user_id, product_id
)
SELECT * FROM added a
WHERE NOT EXISTS (SELECT 1 FROM e WHERE kind = 'purchase' AND e.user_id = a.user_id AND e.product_id = a.product_id
                  AND e."timestamp" >= a.last_added)
"""

SEARCH_CONVERSION_SQL = f"""{NUMBERED}, followed AS (
  SELECT *, count(*) FILTER (WHERE kind = 'purchase')
              OVER (PARTITION BY user_id, session ORDER BY ts, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later,
         regexp_extract(page_url, '[?&]q=([^&#]*)', 1) AS written
  FROM numbered
), searches AS (
  SELECT user_id, later, CASE WHEN regexp_matches(written, '%($|[^0-9A-Fa-f]|.$|.[^0-9A-Fa-f])') THEN written
                              ELSE url_decode(replace(written, '+', ' ')) END AS term
  FROM followed WHERE regexp_matches(page_url, '^/search[?]([^#]*&)?q=')
)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE later > 0) AS purchased_searches, count(*) FILTER (WHERE later > 0) / count(*) AS purchase_rate
FROM searches GROUP BY term
"""

USER_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week FROM web_events
), cohorts AS (
  SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks
), counts AS (
  SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, count(*) AS active_users FROM cohorts GROUP BY 1, 2
)
SELECT *, max(active_users) FILTER (WHERE week_number = 0) OVER (PARTITION BY cohort_week) AS cohort_users,
       active_users / max(active_users) FILTER (WHERE week_number = 0) OVER (PARTITION BY cohort_week) AS retention
FROM counts
"""

VISIT_RECONCILIATION_SQL = f"""{NUMBERED}, tracked AS (
  SELECT n.user_id, n.session, n.ts, v.visit_id FROM numbered n LEFT JOIN event_visits v ON v.event_id = n.id
), spread AS (
  SELECT visit_id FROM (SELECT DISTINCT visit_id, user_id, session FROM tracked WHERE visit_id IS NOT NULL) x
  GROUP BY visit_id HAVING count(*) > 1
)
SELECT t.user_id, min(ts) AS session_start, count(*) AS events, count(t.visit_id) AS tracked_events,
       count(DISTINCT t.visit_id) AS visits,
       count(t.visit_id) = count(*) AND count(DISTINCT t.visit_id) = 1 AND count(s.visit_id) = 0 AS agrees
FROM tracked t LEFT JOIN spread s ON s.visit_id = t.visit_id
GROUP BY t.user_id, t.session
"""
