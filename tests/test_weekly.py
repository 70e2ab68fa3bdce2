import datetime as dt

import pytest
from tavola.plans import jobs
from tavola.sqlref import over_clean_lines

from .conftest import assert_frames_match, duck_for


def test_weekly_metrics_matches_reference_sql(spark, sf001):
    got = jobs.weekly_metrics(spark, sf001)
    want = duck_for(sf001).sql(over_clean_lines("operators/weekly_metrics.sql"))
    assert_frames_match(got, want, ["store_id"])
