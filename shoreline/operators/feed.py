"""Click records from a message topic: parse JSON payloads, set malformed ones aside,
and collapse redeliveries and producer retries to one row per event.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON value's own
type, so a field is accepted only when its JSON type is the declared one (an ``id``
sent as text is malformed, where a plain JSON reader would coerce or null it). All of
it is JVM-side expressions and works the same on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.session import load_table

# The click event's fields in order, with the JSON type each must have.
EVENT_TEXT_FIELDS = ("user_id", "event_type", "page_url", "referrer", "device", "browser", "ip", "product_id")
EVENT_COLUMNS = ("id", "timestamp", *EVENT_TEXT_FIELDS)

# The declared schema of a parsed click event.
EVENT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in EVENT_TEXT_FIELDS]
)
FEED_COLUMNS = ("feed_partition", "feed_offset", "published_at")

# ISO-8601 date and time with a zone: Z or an hour offset.
ISO_INSTANT_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

_WHOLE_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_ABSENT = ("VOID",)


def _json_type(v: Column, name: str) -> Column:
    """Type name of a field's JSON value; NULL when the field is absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _type_ok(t: Column, allowed: tuple[str, ...]) -> Column:
    return t.isNull() | t.isin(*_ABSENT, *allowed)


def parse_feed(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Feed rows with ``well_formed`` and the parsed event columns.

    Well-formed means the payload is a JSON object whose present fields have the
    expected types: ``id`` a whole number, ``timestamp`` an ISO-8601 string with a zone,
    the other fields strings. Missing and null fields give NULL, unknown fields are ignored and
    names match case-sensitively. NULL, empty, truncated and non-JSON payloads are
    malformed. Text values are kept exactly; the timestamp becomes an instant.

    The payload is parsed once per row in its own projection. The checks and values are
    then produced by a generator over that parsed value: a filter on ``well_formed``
    stays above the generator instead of being pushed down and re-parsing the payload
    for every field it mentions.
    """
    payload = F.col(payload_col)
    # The parser ignores what follows a complete value. As a list's only item and as a field's
    # value at once, a payload parses only if it is one value with nothing behind it.
    alone = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    value = F.when(alone, F.try_variant_get(inside, "$.v", "variant"))
    with_value = feed.select(*FEED_COLUMNS, payload.alias("payload"), value.alias("_v"))
    v = F.col("_v")
    # Values are read with try_variant_get: a field of the wrong type gives NULL instead of
    # failing the job, and such a row is malformed anyway.
    ts_text = F.try_variant_get(v, "$.timestamp", "string")
    ts_type = _json_type(v, "timestamp")
    timestamp_ok = _type_ok(ts_type, ()) | (
        (ts_type == F.lit("STRING")) & ts_text.rlike(ISO_INSTANT_WITH_ZONE) & F.try_to_timestamp(ts_text).isNotNull()
    )
    checks = [
        F.schema_of_variant(v).startswith("OBJECT<"),
        _type_ok(_json_type(v, "id"), _WHOLE_NUMBER_TYPES),
        timestamp_ok,
        *[_type_ok(_json_type(v, name), ("STRING",)) for name in EVENT_TEXT_FIELDS],
    ]
    well_formed = F.lit(True)
    for c in checks:
        well_formed = well_formed & F.coalesce(c, F.lit(False))
    fields = F.struct(
        well_formed.alias("well_formed"),
        F.try_variant_get(v, "$.id", "bigint").alias("id"),
        F.try_to_timestamp(ts_text).alias("timestamp"),
        *[F.try_variant_get(v, f"$.{name}", "string").alias(name) for name in EVENT_TEXT_FIELDS],
    )
    exploded = with_value.select(*FEED_COLUMNS, "payload", F.inline(F.array(fields)))
    ok = F.col("well_formed")
    return exploded.select(
        *FEED_COLUMNS,
        "payload",
        "well_formed",
        *[F.when(ok, F.col(f.name)).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields],
    )


def landed_events(parsed: DataFrame) -> DataFrame:
    """Well-formed feed rows, copies included: feed position, publish time, event fields."""
    return parsed.where(F.col("well_formed")).select(*FEED_COLUMNS, *EVENT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed feed rows, copies included, with the payload exactly as received."""
    return parsed.where(~F.col("well_formed")).select(*FEED_COLUMNS, "payload")


def deduplicate_events(parsed: DataFrame) -> DataFrame:
    """One row per event id, taking every field from the earliest copy: smallest
    ``published_at``, then ``feed_partition``, then ``feed_offset``.

    ``min_by`` is an ordinary mergeable aggregate, so copies are reduced inside each task
    before the shuffle and the result does not depend on read order.
    """
    events = parsed.where(F.col("well_formed") & F.col("id").isNotNull())
    order = F.struct("published_at", "feed_partition", "feed_offset")
    fields = F.struct(*[c for c in EVENT_COLUMNS if c != "id"])
    earliest = events.groupBy("id").agg(F.min_by(fields, order).alias("e"))
    return earliest.select("id", *[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS if c != "id"])


def feed_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined(parse_feed(load_table(spark, tables_dir, "event_feed")))


def feed_dedup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_events(parse_feed(load_table(spark, tables_dir, "event_feed")))


# Reference SQL over event_feed, for tests: well-formedness from DuckDB's JSON functions.
_FEED_TYPES = """
  SELECT f.*, coalesce(json_type(j) = 'OBJECT', FALSE) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM event_feed) f
"""

_FEED_WELL_FORMED = """
  is_object
  AND coalesce(json_type(j, '$.id') IN ('UBIGINT', 'BIGINT', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.timestamp') = 'NULL'
               OR (json_type(j, '$.timestamp') = 'VARCHAR'
                   AND regexp_matches(j ->> '$.timestamp',
                       '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}(:?\\d{2})?)$')), TRUE)
  AND coalesce(json_type(j, '$.user_id') IN ('VARCHAR', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.event_type') IN ('VARCHAR', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.page_url') IN ('VARCHAR', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.referrer') IN ('VARCHAR', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.device') IN ('VARCHAR', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.browser') IN ('VARCHAR', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.ip') IN ('VARCHAR', 'NULL'), TRUE)
  AND coalesce(json_type(j, '$.product_id') IN ('VARCHAR', 'NULL'), TRUE)
"""

FEED_QUARANTINE_SQL = f"""
SELECT feed_partition, feed_offset, published_at, payload
FROM ({_FEED_TYPES}) t
WHERE payload IS NULL OR NOT coalesce({_FEED_WELL_FORMED}, FALSE)
"""

_FEED_EVENTS = f"""
  SELECT feed_partition, feed_offset, published_at,
         CAST(j ->> '$.id' AS BIGINT) AS id,
         CAST(j ->> '$.timestamp' AS TIMESTAMPTZ) AS "timestamp",
         j ->> '$.user_id' AS user_id, j ->> '$.event_type' AS event_type,
         j ->> '$.page_url' AS page_url, j ->> '$.referrer' AS referrer,
         j ->> '$.device' AS device, j ->> '$.browser' AS browser,
         j ->> '$.ip' AS ip, j ->> '$.product_id' AS product_id
  FROM ({_FEED_TYPES}) t
  WHERE payload IS NOT NULL AND coalesce({_FEED_WELL_FORMED}, FALSE)
"""

MESSAGE_STREAM_INGEST_SQL = _FEED_EVENTS

FEED_DEDUP_SQL = f"""
SELECT id, "timestamp", user_id, event_type, page_url, referrer, device, browser, ip, product_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY published_at, feed_partition, feed_offset) AS copy
  FROM ({_FEED_EVENTS}) e
  WHERE id IS NOT NULL
) ranked
WHERE copy = 1
"""

FEED_EVENT_WINDOWS_SQL = f"""
SELECT to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300 + 300) AS window_end,
       event_type, CAST(count(*) AS BIGINT) AS events
FROM ({FEED_DEDUP_SQL}) d
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""
