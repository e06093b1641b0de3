"""Reports over sessions and weeks against row-by-row SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoreline.operators import visits
from shoreline.session import load_table
from tests.conftest import assert_matches_sql, assert_no_python


@pytest.mark.parametrize("report", ["session_attribution", "cart_abandonment", "search_conversion", "user_retention", "visit_reconciliation"])
def test_report_matches_reference_sql(spark, tables_dir, duck, report):
    result = getattr(visits, f"{report}_from_tables")(spark, tables_dir)
    assert_matches_sql(result, duck, getattr(visits, f"{report.upper()}_SQL"))
    assert_no_python(result)


def test_purchases_and_users_add_up(spark, tables_dir):
    events = load_table(spark, tables_dir, "web_events")
    bought = events.where("lower(trim(event_type)) = 'purchase'").count()
    assert visits.session_attribution(events).agg(F.sum("purchases")).first()[0] == bought
    first_weeks = visits.user_retention(events).where("week_number = 0")
    assert first_weeks.agg(F.sum("active_users")).first()[0] == events.select("user_id").distinct().count()


@pytest.mark.parametrize("url, term", [
    ("/search?q=red+shoes%21", "red shoes!"), ("/search?page=2&q=caf%C3%A9&q=tea", "café"), ("/search?q=", ""), ("/search?q=a#b&c", "a"),
    ("/search?q=100%", "100%"), ("/search?q=a+%zz", "a+%zz"), ("/search?q=%C3+x", "%C3+x"), ("/search?q=%ED%A0%80", "%ED%A0%80"),
    ("/search?q=%F0%9F%98%80", "\N{GRINNING FACE}"), ("/search?iq=a", None), ("/search?x=1#&q=a", None), ("/product/x?q=a", None),
])
def test_search_terms(spark, url, term):
    assert spark.createDataFrame([(url,)], "page_url string").select(visits.search_term("page_url")).first()[0] == term
