"""Topic records: parsing, quarantine and deduplication."""

from __future__ import annotations

import datetime
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoreline.operators.feed import (
    FEED_DEDUP_SQL,
    FEED_QUARANTINE_SQL,
    MESSAGE_STREAM_INGEST_SQL,
    deduplicate_events,
    landed_events,
    parse_feed,
    quarantined,
)
from shoreline.session import load_table
from tests.conftest import assert_matches_sql, assert_no_python

UTC = datetime.timezone.utc
FEED_SCHEMA = "feed_offset bigint, feed_partition int, msg_key string, payload string, published_at timestamp"
T0 = datetime.datetime(2026, 3, 2, tzinfo=UTC)


def _feed(spark, payloads):
    rows = [(i, 0, "U1", p, T0 + datetime.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark, tables_dir):
    return load_table(spark, tables_dir, "event_feed")


def test_feed_results_match_reference_sql(feed, duck):
    parsed = parse_feed(feed)
    assert_matches_sql(landed_events(parsed), duck, MESSAGE_STREAM_INGEST_SQL)
    assert_matches_sql(quarantined(parsed), duck, FEED_QUARANTINE_SQL)
    assert_matches_sql(deduplicate_events(parsed), duck, FEED_DEDUP_SQL)
    assert_no_python(deduplicate_events(parsed))


def test_every_record_is_landed_or_quarantined(feed):
    parsed = parse_feed(feed)
    assert landed_events(parsed).count() + quarantined(parsed).count() == feed.count()


def test_well_formed_means_json_types_match(spark):
    # Made-up payloads, one per kind of malformed record.
    payloads = [
        '{"id": 1, "timestamp": "2026-03-02T00:11:40.260422Z", "user_id": "U1", "event_type": "View"}',
        '{"id": 2, "extra": {"x": 1}, "schema_version": 2}',
        '{"id": 3, "timestamp": "2026-03-02T01:00:00+01:00"}',
        '{"user_id": "U9"}',
        '{"id": "4"}',
        "",
        None,
        "not json",
        '{"id": 5, "time',
        "[1, 2]",
        '{"id": 6, "user_id": 6}',
        '{"id": 7, "timestamp": "2026-03-02T00:11:40"}',
        '{"id": 8, "timestamp": 1772400000}',
        '{"ID": 9}',
    ]
    parsed = {r.feed_offset: r for r in parse_feed(_feed(spark, payloads)).collect()}
    assert [o for o, r in sorted(parsed.items()) if r.well_formed] == [0, 1, 2, 3, 13]
    assert parsed[0].event_type == "View" and parsed[0].id == 1
    assert parsed[0].timestamp == datetime.datetime(2026, 3, 2, 0, 11, 40, 260422)
    assert parsed[2].timestamp == datetime.datetime(2026, 3, 2, 0, 0)
    assert parsed[3].id is None and parsed[3].user_id == "U9"
    assert parsed[13].id is None


def test_dedup_takes_the_earliest_copy_whatever_the_read_order(spark):
    early = T0
    late = T0 + datetime.timedelta(minutes=5)
    rows = [
        (10, 1, "U1", '{"id": 1, "event_type": "retry"}', late),
        (3, 2, "U1", '{"id": 1, "event_type": "second"}', early),
        (2, 2, "U1", '{"id": 1, "event_type": "first"}', early),
        (5, 0, "U1", '{"id": 1, "event_type": "other-partition"}', early + datetime.timedelta(seconds=1)),
        (1, 0, "U2", '{"id": 2, "event_type": "only"}', early),
        (1, 0, "U2", '{"id": 2, "event_type": "only"}', early),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    for ordered in (df, df.orderBy("feed_offset"), df.orderBy(df.published_at.desc()), df.repartition(3)):
        got = {r.id: r.event_type for r in deduplicate_events(parse_feed(ordered)).collect()}
        assert got == {1: "first", 2: "only"}


_TEXT_FIELDS = ("user_id", "event_type", "page_url", "referrer", "device", "browser", "ip", "product_id")
_TIMES = ["2026-03-02T00:11:40Z", "2026-03-02T00:11:40.123456+01:00", "2026-03-02T00:11:40", "yesterday",
          "2026-13-40T10:00:00Z"]
_GOOD_TIMES = {"2026-03-02T00:11:40Z", "2026-03-02T00:11:40.123456+01:00"}
_values = st.one_of(st.integers(min_value=-10, max_value=10**6), st.text(max_size=4), st.none(), st.booleans(),
                    st.sampled_from(_TIMES), st.lists(st.integers(), max_size=2))


def _well_formed(payload: str) -> bool:
    # The rule, restated directly on Python's JSON values.
    try:
        value = json.loads(payload)
    except ValueError:
        return False
    if not isinstance(value, dict):
        return False
    for name, v in value.items():
        if v is None:
            continue
        if name == "id" and (not isinstance(v, int) or isinstance(v, bool)):
            return False
        if name == "timestamp" and not (isinstance(v, str) and v in _GOOD_TIMES):
            return False
        if name in _TEXT_FIELDS and not isinstance(v, str):
            return False
    return True


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(st.sampled_from(["id", "timestamp", *_TEXT_FIELDS, "extra"]), _values,
                                          max_size=6), st.integers(min_value=0, max_value=3)),
                min_size=1, max_size=25))
def test_well_formed_matches_the_rule_on_generated_payloads(spark, records):
    # Made-up payloads; the second number cuts some of them short.
    payloads = []
    for fields, cut in records:
        text = json.dumps(fields)
        payloads.append(text[: len(text) // 2] if cut == 0 and len(text) > 2 else text)
    parsed = {r.feed_offset: r.well_formed for r in parse_feed(_feed(spark, payloads)).collect()}
    assert [parsed[i] for i in range(len(payloads))] == [_well_formed(p) for p in payloads]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=4), st.integers(min_value=0, max_value=5),
                          st.integers(min_value=0, max_value=2), st.integers(min_value=0, max_value=50)),
                min_size=1, max_size=30))
def test_dedup_keeps_the_earliest_copy_of_every_id(spark, copies):
    # Made-up copies: (id, seconds after the first publish, partition, offset).
    rows = [(offset, part, "U1", json.dumps({"id": i, "event_type": f"{sec}-{part}-{offset}"}),
             T0 + datetime.timedelta(seconds=sec)) for i, sec, part, offset in copies]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    expected = {}
    for i, sec, part, offset in copies:
        key = (sec, part, offset)
        if i not in expected or key < expected[i]:
            expected[i] = key
    got = {r.id: r.event_type for r in deduplicate_events(parse_feed(df.repartition(3))).collect()}
    assert got == {i: f"{s}-{p}-{o}" for i, (s, p, o) in expected.items()}
