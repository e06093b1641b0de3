"""Customer profiles and the log of their changes: present state, versions, and drift.

A log row holds the whole profile after a change. Only ``change_id`` orders changes; copies
of a log row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.operators.customers import PROFILE_COLUMNS
from shoreline.session import load_table

DELETE = "delete"
VALUES = PROFILE_COLUMNS[1:]
#: Changes whose ids lie within this range are ordered together: at most this many rows.
CHANGE_RANGE = 1_000_000


def apply_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """The profiles after all ``changes``: each customer's last change decides.

    The last change is found by a partial-then-final aggregation, so a customer with very many
    changes costs one row per task; the profiles are then joined once.
    """
    last = changes.groupBy("id").agg(F.max_by(F.struct("op", *VALUES), "change_id").alias("last"))
    rows = profiles.select("id", F.struct(*VALUES).alias("old")).join(last, "id", "full")
    changed = F.col("last").isNotNull()
    values = [F.when(changed, F.col("last")[c]).otherwise(F.col("old")[c]).alias(c) for c in VALUES]
    return rows.where(~changed | (F.col("last")["op"] != DELETE)).select("id", *values)


def landed_drift(landed: DataFrame, present: DataFrame) -> DataFrame:
    """Customers on which a landed copy and the source's present state differ.

    ``status`` is 'missing' (only the source has the id), 'extra' (only the copy has it) or
    'changed', with the names of the differing columns. NULL equals NULL.
    """
    sides = (rows.select("id", F.struct(*VALUES).alias(name)) for rows, name in ((landed, "old"), (present, "new")))
    rows = next(sides).join(next(sides), "id", "full")
    differing = F.concat_ws(",", *(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in VALUES))
    status = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").when(differing != "", "changed")
    rows = rows.select("id", status.alias("status"), F.when(status == "changed", differing).alias("changed_columns"))
    return rows.where("status is not null")


def customer_history(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each profile with its period of validity.

    A change that is no delete starts a version, and the customer's next change ends it. A
    version from ``profiles`` has no start. Times are kept as recorded, in whatever order.

    Changes are ordered within ranges of ``change_id`` first; one row per customer and range
    then carries the count of versions and the next change across ranges. So no task orders
    all changes of a customer.
    """
    base = profiles.select("id", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("timestamp").alias("at"), F.lit(1).alias("starts"), *VALUES)
    logged = changes.dropDuplicates(["change_id"]).select(
        "id", F.col("change_id").alias("place"), F.col("updated_at").alias("at"), (F.col("op") != DELETE).cast("int").alias("starts"), *VALUES
    )
    rows = base.union(logged).withColumn("range", F.floor(F.col("place") / CHANGE_RANGE))
    in_range = Window.partitionBy("id", "range").orderBy("place")
    rows = rows.withColumn("following", F.lead(F.struct("at")).over(in_range)).withColumn("nth", F.sum("starts").over(in_range))

    ranges = rows.groupBy("id", "range").agg(F.min_by(F.struct("at"), "place").alias("first"), F.sum("starts").alias("starts"))
    by_id = Window.partitionBy("id").orderBy("range")
    earlier = F.coalesce(F.sum("starts").over(by_id.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("id", "range", F.lead("first").over(by_id).alias("next_first"), earlier.alias("earlier"))

    following = F.coalesce("following", "next_first")
    return rows.where("starts = 1").join(ranges, ["id", "range"]).select(
        "id", (F.col("earlier") + F.col("nth")).alias("version"), *VALUES, F.col("at").alias("valid_from"),
        following["at"].alias("valid_to"), following.isNull().alias("is_current"),
    )


def landed_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a copy that only ever received new customers has lost of the source's changes."""
    landed = load_table(spark, tables_dir, "shoppers")
    return landed_drift(landed, apply_changes(landed, load_table(spark, tables_dir, "shopper_changes")))


def customer_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_history(load_table(spark, tables_dir, "shoppers"), load_table(spark, tables_dir, "shopper_changes"))


# Reference SQL, for tests.
_LAST = """
WITH last AS (
  SELECT * FROM shopper_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
), present AS (
  SELECT id, name, age, occupation, income, owns_car, phone_number FROM last WHERE op <> 'delete'
  UNION ALL
  SELECT id, name, age, occupation, income, owns_car, phone_number FROM shoppers WHERE id NOT IN (SELECT id FROM last)
)"""

CUSTOMER_MERGE_SQL = f"{_LAST} SELECT * FROM present"

LANDED_DRIFT_SQL = f"""{_LAST}, compared AS (
  SELECT coalesce(o.id, n.id) AS id,
         CASE WHEN o.id IS NULL THEN 'missing' WHEN n.id IS NULL THEN 'extra' ELSE 'changed' END AS status,
         concat_ws(',', CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END, CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
                   CASE WHEN o.occupation IS DISTINCT FROM n.occupation THEN 'occupation' END,
                   CASE WHEN o.income IS DISTINCT FROM n.income THEN 'income' END,
                   CASE WHEN o.owns_car IS DISTINCT FROM n.owns_car THEN 'owns_car' END,
                   CASE WHEN o.phone_number IS DISTINCT FROM n.phone_number THEN 'phone_number' END) AS changed
  FROM shoppers o FULL JOIN present n ON o.id = n.id
)
SELECT id, status, CASE WHEN status = 'changed' THEN changed END AS changed_columns FROM compared WHERE changed <> ''
"""

CUSTOMER_HISTORY_SQL = """
WITH logged AS (
  SELECT * FROM shopper_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY id) = 1
), steps AS (
  SELECT id, -1 AS change_id, 'base' AS op, CAST(NULL AS TIMESTAMPTZ) AS changed_at, name, age, occupation, income, owns_car, phone_number FROM shoppers
  UNION ALL
  SELECT id, change_id, op, updated_at, name, age, occupation, income, owns_car, phone_number FROM logged
), linked AS (
  SELECT *, lead(changed_at) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current FROM steps WINDOW w AS (PARTITION BY id ORDER BY change_id)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY change_id) AS version, name, age, occupation, income, owns_car, phone_number,
       changed_at AS valid_from, valid_to, is_current
FROM linked WHERE op <> 'delete'
"""
