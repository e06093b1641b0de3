"""Sessionization of clickstreams by inactivity gaps, without a per-user sort of raw rows.

A session breaks where a user's consecutive events lie more than ``gap`` apart. Rows are
first combined into per-user time slots of width ``gap``: inside one slot any two times
are less than ``gap`` apart, so a break can only fall between slots. Each slot keeps just
its first time, last time and row count; the slot table has at most one row per user per
``gap`` of time, however many rows a user makes, so the ordered window that links the
slots never holds more than a user's span of time divided by ``gap``. The raw rows go
through one partial-then-final aggregation and are never sorted per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.session import load_table

THIRTY_MINUTES_US = 30 * 60 * 1_000_000


def time_slot(time_col: str | Column, gap_us: int = THIRTY_MINUTES_US) -> Column:
    """Number of the time slot of width ``gap_us`` that a time falls in."""
    return F.floor(F.unix_micros(time_col) / F.lit(gap_us))


def number_sessions(slots: DataFrame, gap_us: int = THIRTY_MINUTES_US) -> DataFrame:
    """Add ``session``, the number of the slot in which a row's session began.

    ``slots`` has ``user``, ``slot``, ``first_ts`` and ``last_ts``; several rows may share a
    slot, each with a part of its events.
    """
    by_user = Window.partitionBy("user").orderBy("first_ts")
    # Rows of one slot are never a gap apart, so only its earliest row can open a session.
    previous_end = F.max("last_ts").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first_ts") - F.unix_micros(previous_end)
    opened = slots.withColumn("opened", F.when(previous_end.isNull() | (pause > F.lit(gap_us)), F.col("slot")))
    return opened.withColumn("session", F.max("opened").over(by_user.rowsBetween(Window.unboundedPreceding, 0))).drop("opened")


def sessionize(
    events: DataFrame,
    user_col: str = "user_id",
    time_col: str = "timestamp",
    gap_us: int = THIRTY_MINUTES_US,
) -> DataFrame:
    """``(user, session_start, session_end, events)``, one row per session.

    A row starts a session when it is the user's first or comes more than ``gap_us``
    microseconds after the previous row; a gap of exactly ``gap_us`` stays in the
    session. Rows with a NULL time or user are not sessionized.
    """
    slots = (
        events.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(F.col(user_col).alias("user"), time_slot(time_col, gap_us).alias("slot"))
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return (
        number_sessions(slots, gap_us).groupBy("user", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("n").cast("long").alias("events"),
        )
        .select(F.col("user").alias(user_col), "session_start", "session_end", "events")
    )


# Reference SQL over web_events, for tests: the textbook per-row lag formulation.
SESSIONIZE_CLICKS_SQL = """
WITH ordered AS (
  SELECT user_id, id, "timestamp" AS ts,
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", id) AS prev_ts
  FROM web_events
), flagged AS (
  SELECT user_id, id, ts,
         CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM ordered
), numbered AS (
  SELECT user_id, ts,
         sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events
FROM numbered
GROUP BY user_id, session
"""


def sessionize_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize(load_table(spark, tables_dir, "web_events"))
