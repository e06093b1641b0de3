"""Clickstream reports and sessionization."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoreline.operators.clickstream import (
    DAILY_ACTIVE_USERS_SQL,
    EVENT_MIX_SQL,
    EVENTS_PER_USER_SQL,
    PRODUCT_FUNNEL_SQL,
    REFERRER_CONVERSION_SQL,
    TOP_PRODUCTS_DAILY_SQL,
    DEVICE_CONVERSION_SQL,
    LATE_EVENTS_SQL,
    late_events,
    device_conversion,
    top_products_daily,
    daily_active_users,
    event_mix,
    events_per_user,
    product_funnel,
    referrer_conversion,
)
from shoreline.operators.aggregates import word_count
from shoreline.operators.documents import DOCUMENT_WORD_COUNT_SQL
from shoreline.operators.sessions import SESSIONIZE_CLICKS_SQL, sessionize
from shoreline.session import load_table
from tests.conftest import assert_matches_sql, assert_no_python

UTC = datetime.timezone.utc


@pytest.fixture(scope="module")
def events(spark, tables_dir):
    return load_table(spark, tables_dir, "web_events")


@pytest.mark.parametrize(
    "report, sql",
    [
        (product_funnel, PRODUCT_FUNNEL_SQL),
        (referrer_conversion, REFERRER_CONVERSION_SQL),
        (daily_active_users, DAILY_ACTIVE_USERS_SQL),
        (event_mix, EVENT_MIX_SQL),
        (events_per_user, EVENTS_PER_USER_SQL),
        (sessionize, SESSIONIZE_CLICKS_SQL),
        (top_products_daily, TOP_PRODUCTS_DAILY_SQL),
        (device_conversion, DEVICE_CONVERSION_SQL),
    ],
)
def test_report_matches_reference_sql(events, duck, report, sql):
    result = report(events)
    assert_matches_sql(result, duck, sql)
    assert_no_python(result)


def test_event_mix_counts_sum_to_rows(events):
    assert sum(r.events for r in event_mix(events).collect()) == events.count()


def _ts(minutes: float, seconds: float = 0.0):
    base = datetime.datetime(2026, 3, 2, 8, 0, tzinfo=UTC)
    return base + datetime.timedelta(minutes=minutes, seconds=seconds)


def test_sessions_break_only_on_gaps_longer_than_thirty_minutes(spark):
    # Made-up clicks of two users; one row arrives late in id order.
    rows = [
        (1, _ts(0), "U1"),
        (2, _ts(30), "U1"),  # exactly 30 minutes: same session
        (3, _ts(60, 0.000001), "U1"),  # 30 minutes and a microsecond: new session
        (4, _ts(61), "U1"),
        (5, _ts(10), "U1"),  # late row, placed by time inside the first session
        (6, _ts(0), "U2"),
        (7, _ts(0), "U2"),  # tie on time
        (8, _ts(200), "U2"),
    ]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp, user_id string")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    assert got == [
        ("U1", _ts(0).replace(tzinfo=None), _ts(30).replace(tzinfo=None), 3),
        ("U1", _ts(60, 0.000001).replace(tzinfo=None), _ts(61).replace(tzinfo=None), 2),
        ("U2", _ts(0).replace(tzinfo=None), _ts(0).replace(tzinfo=None), 2),
        ("U2", _ts(200).replace(tzinfo=None), _ts(200).replace(tzinfo=None), 1),
    ]


def test_session_events_sum_to_each_users_rows(events):
    per_user = {r.user_id: r.events for r in events_per_user(events).collect()}
    summed: dict[str, int] = {}
    for r in sessionize(events).collect():
        summed[r.user_id] = summed.get(r.user_id, 0) + r.events
    assert summed == per_user


def test_sessionize_never_sorts_raw_rows_per_user(events):
    plan = sessionize(events)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Raw rows are shuffled on (user, time slot) after a partial aggregation; only the
    # per-slot table is shuffled on the user alone for the windows.
    assert len(exchanges) == 2
    assert "_groupingexpression" in exchanges[1] and "partial_count" in plan
    assert plan.count("Sort [") == 1


def test_document_word_count_matches_reference_sql(spark, tables_dir, duck):
    docs = load_table(spark, tables_dir, "documents")
    assert_matches_sql(word_count(docs, "text"), duck, DOCUMENT_WORD_COUNT_SQL)


def test_word_count_splits_on_ascii_white_space_only(spark):
    texts = [("a b\tc\nd\re\x0bf\x0cg",), ("OK ok  ok",), ("non breaking",), (None,), ("  ",)]
    df = spark.createDataFrame(texts, "text string")
    got = {r.word: r["count"] for r in word_count(df, "text").collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "g": 1, "OK": 1, "ok": 2, "non breaking": 1}


def test_top_products_keep_k_per_day_before_the_shuffle(events):
    plan = top_products_daily(events)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    per_day = {}
    for r in top_products_daily(events, k=3).collect():
        per_day.setdefault(r.event_date, []).append((r.rank, r.purchases, r.product_id))
    for rows in per_day.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 3
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("bucket_keys", [97, 1 << 20])
def test_late_events_match_a_global_ordering(events, duck, bucket_keys):
    assert_matches_sql(late_events(events, bucket_keys=bucket_keys), duck, LATE_EVENTS_SQL)


def test_late_events_on_a_day_without_late_rows(spark):
    utc = datetime.timezone.utc
    rows = [(1, datetime.datetime(2026, 3, 2, 1, tzinfo=utc)), (2, datetime.datetime(2026, 3, 2, 2, tzinfo=utc)),
            (3, datetime.datetime(2026, 3, 3, 0, tzinfo=utc)), (4, datetime.datetime(2026, 3, 2, 23, tzinfo=utc))]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp")
    got = {r.event_date: (r.events, r.late_events, r.max_lateness_seconds, r.mean_lateness_seconds)
           for r in late_events(df, bucket_keys=2).collect()}
    assert got == {datetime.date(2026, 3, 2): (3, 1, 3600.0, 3600.0), datetime.date(2026, 3, 3): (1, 0, None, None)}


def _brute_sessions(rows, gap_us):
    by_user = {}
    for _, ts, user in rows:
        by_user.setdefault(user, []).append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if (t - prev).total_seconds() * 1_000_000 > gap_us:
                out.append((user, start, prev, count))
                start, count = t, 0
            prev = t
            count += 1
        out.append((user, start, prev, count))
    return sorted(out)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["U1", "U2", "U3"]), st.integers(min_value=0, max_value=24 * 60 * 4)),
                min_size=1, max_size=40))
def test_sessions_match_a_direct_computation(spark, clicks):
    base = datetime.datetime(2026, 3, 2, tzinfo=UTC)
    # Minutes in quarter-minute steps, so gaps of exactly 30 minutes occur often.
    rows = [(i, base + datetime.timedelta(seconds=15 * q), user) for i, (user, q) in enumerate(clicks)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp, user_id string")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    naive = [(u, s.replace(tzinfo=None), e.replace(tzinfo=None), n) for u, s, e, n in _brute_sessions(rows, 1_800_000_000)]
    assert got == sorted(naive)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3 * 24 * 60), min_size=1, max_size=40, unique=False),
       st.sampled_from([1, 3, 7, 1 << 20]))
def test_late_events_match_a_direct_computation(spark, minutes, bucket_keys):
    base = datetime.datetime(2026, 3, 2, tzinfo=UTC)
    # Made-up events: ids with gaps, times in any order.
    rows = [(2 * i + 1, base + datetime.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp")
    expected = {}
    for i, (_, ts) in enumerate(rows):
        day = ts.date()
        events, late, worst, total = expected.get(day, (0, 0, None, 0))
        events += 1
        if i > 0 and ts < rows[i - 1][1]:
            lateness = int((rows[i - 1][1] - ts).total_seconds() * 1_000_000)
            late += 1
            worst = lateness if worst is None else max(worst, lateness)
            total += lateness
        expected[day] = (events, late, worst, total)
    want = {d: (e, n, None if w is None else w / 1e6, None if n == 0 else t / n / 1e6)
            for d, (e, n, w, t) in expected.items()}
    got = {r.event_date: (r.events, r.late_events, r.max_lateness_seconds, r.mean_lateness_seconds)
           for r in late_events(df, bucket_keys=bucket_keys).collect()}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\n\r\x0b\x0c\u00a0\u2003.")), max_size=12),
                min_size=1, max_size=20))
def test_word_counts_match_a_direct_split(spark, texts):
    import collections
    import re

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = collections.Counter(w for t in texts for w in re.split(r"[ \t\n\r\x0b\x0c]+", t) if w)
    assert {r.word: r["count"] for r in word_count(df, "text").collect()} == dict(expected)


def test_reports_keep_null_keys_as_their_own_group(spark):
    utc = datetime.timezone.utc
    # Made-up events with a NULL product and a NULL user.
    rows = [(1, datetime.datetime(2026, 3, 2, tzinfo=utc), None, "view", "/", "mobile", "Edge", None),
            (2, datetime.datetime(2026, 3, 2, tzinfo=utc), "U1", " Purchase", "/", "mobile", "Edge", "P1")]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp, user_id string, event_type string, "
                                     "referrer string, device string, browser string, product_id string")
    funnel = {r.product_id: (r.events, r.views, r.purchases) for r in product_funnel(df).collect()}
    assert funnel == {None: (1, 1, 0), "P1": (1, 0, 1)}
    assert {r.user_id: r.events for r in events_per_user(df).collect()} == {None: 1, "U1": 1}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=2), st.sampled_from(["P1", "P2", "P3", "P4"]),
                          st.sampled_from(["purchase", " Purchase", "view"])), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=3))
def test_top_products_match_a_direct_ranking(spark, clicks, k):
    import collections

    base = datetime.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(i, base + datetime.timedelta(days=d), kind, p) for i, (d, p, kind) in enumerate(clicks)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp, event_type string, product_id string")
    counts = collections.Counter((ts.date(), p) for _, ts, kind, p in rows if kind.strip().lower() == "purchase")
    expected = []
    for day in sorted({d for d, _ in counts}):
        ranked = sorted(((n, p) for (d, p), n in counts.items() if d == day), key=lambda t: (-t[0], t[1]))
        expected += [(day, rank, p, n) for rank, (n, p) in enumerate(ranked[:k], start=1)]
    got = sorted(tuple(r) for r in top_products_daily(df, k=k).collect())
    assert got == sorted(expected)
