"""Each job against an independent SQL statement of its result, run in DuckDB."""

import pytest

from tavola.operators import menu
from tavola.plans import jobs
from tavola.sqlref import over_clean_lines, sql_text

from .conftest import assert_frames_match, duck_for


def _statement(path, over_clean):
    return over_clean_lines(path) if over_clean else sql_text(path)


ODD_CASES = ["clean_till_feed", "weekly_metrics", "item_performance", "day_patterns", "weekend_lift",
             "category_revenue", "store_daily_revenue", "delivery_repeats_report", "weekly_restatements",
             "weekly_order_metrics", "order_value_spread", "dish_pairings", "off_menu_names", "price_variation", "late_arrivals_report"]


def test_recommendations_match_reference_sql(spark, sf001):
    got = menu.menu_recommendations(jobs.clean_lines(spark, sf001))
    want = duck_for(sf001).sql(over_clean_lines("operators/menu_recommendations.sql"))
    assert_frames_match(got, want, ["store_id", "seq"])
