"""The feed stream's tables, batch by batch. All deliveries are made up."""

import datetime as dt
import os

from tavola.sources.tables import FEED_SCHEMA
from tavola.streaming.exports import run_export_stream
from tavola.streaming.feed import FeedViews, _repeated

T0 = dt.datetime(2026, 2, 17, 12, 0)


def batch(spark, *rows):
    return spark.createDataFrame([(i, 1, T0, "T1", day, item, "C", "2", "3.5", "pos", "R-0") for i, day, item in rows], FEED_SCHEMA)


def test_open_weeks_are_returned_and_a_dateless_first_batch_is_harmless(spark, tmp_path):
    views = FeedViews(f"{tmp_path}/out")
    views.process(batch(spark, (1, "N/A", "A")), 0)
    views.process(batch(spark, (2, "2026-02-16", "A"), (3, "2026-02-17", "B")), 1)
    week = views.weekly(spark).collect()
    assert [(r.store_id, r.week_start, r.lines, float(r.revenue), r.top_item) for r in week] == [(1, dt.date(2026, 2, 16), 2, 14.0, "A")]
    assert sum(r.deliveries for r in views.hourly(spark).collect()) == 3


def delivery(line, arrived, day, item="A"):
    return (line, 1, arrived, "T1", day, item, "C", "2", "3.5", "pos", "R-0")


def fed(spark, tmp_path, view, *batches):
    views = FeedViews(f"{tmp_path}/out", (view,))
    for number, rows in enumerate(batches):
        views.process(spark.createDataFrame(list(rows), FEED_SCHEMA), number)
    return views


def test_small_export_files_share_a_batch(spark, tmp_path):
    folder = tmp_path / "in" / "S-1"
    folder.mkdir(parents=True)
    for n in range(25):
        (folder / f"{n}.csv").write_text(f"date,item_name,category,quantity,unit_price\n2026-02-16,Dish {n},C,1,2.5\n")
    stores = spark.createDataFrame([(1, "S-1")], "store_id bigint, store_code string")
    assert run_export_stream(spark, f"{tmp_path}/in", stores, f"{tmp_path}/out").sales(spark).count() == 25
    assert len([d for d in os.listdir(tmp_path / "out" / "sales") if d.startswith("batch=")]) == 1


def test_a_first_delivery_that_comes_in_late_makes_the_known_one_a_repeat(spark, tmp_path):
    early = T0 - dt.timedelta(days=2)
    views = fed(spark, tmp_path, "hourly", [delivery(1, T0, "2026-02-15")], [delivery(1, early, "2026-02-15")])
    assert sorted((r.deliveries, r.lines, r.repeats) for r in views.hourly(spark).collect()) == [(1, 1, 0), (1, 1, 1)]


def test_daily_revenue_follows_a_line_to_its_new_day_and_is_stored_by_month(spark, tmp_path):
    days = [delivery(n, T0, f"2026-02-{n}") for n in range(14, 18)]
    views = fed(spark, tmp_path, "daily", days, [delivery(14, T0 + dt.timedelta(hours=1), "2026-02-15")])
    assert sorted((r.date.day, r.lines, float(r.revenue)) for r in views.daily(spark).collect()) == [(15, 2, 14.0), (16, 1, 7.0), (17, 1, 7.0)]
    assert len([d for d in os.listdir(tmp_path / "out" / "daily") if "=" in d]) == 1


def test_a_copy_in_a_later_batch_is_not_stored_again(spark, tmp_path):
    good, bad = delivery(1, T0, "2026-02-16"), delivery(2, T0, "N/A")
    fed(spark, tmp_path, "", [good, bad], [good, bad, delivery(3, T0, "2026-02-16")])
    assert spark.read.parquet(f"{tmp_path}/out/deliveries").count() == 2
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_a_closed_week_loses_a_line_that_is_delivered_anew_for_another_week(spark, tmp_path):
    later = T0 + dt.timedelta(days=14)
    views = fed(spark, tmp_path, "weekly", [delivery(1, T0, "2026-02-16"), delivery(2, T0, "2026-02-16", "B")],
                [delivery(3, later, "2026-03-02")], [delivery(1, later + dt.timedelta(hours=1), "2026-03-02")])
    assert sorted((r.week_start.isoformat(), r.lines, r.top_item) for r in views.weekly(spark).collect()) == [("2026-02-16", 1, "B"), ("2026-03-02", 2, "A")]


def test_only_what_a_batch_delivers_again_is_grouped(spark):
    keys = spark.createDataFrame([(1, 0), (2, 0), (2, 1), (3, 1), (3, 1), (4, 0), (4, 0), (None, 0), (None, 0)], "line_id bigint, earlier int")
    assert {tuple(r) for r in _repeated(keys).collect()} == {(2, 1), (4, 0), (None, 0)}


def test_a_line_delivered_twice_in_a_batch_and_before_counts_once(spark, tmp_path):
    hours = [T0 + dt.timedelta(hours=n) for n in range(4)]
    views = fed(spark, tmp_path, "daily", [delivery(1, hours[0], "2026-02-14"), delivery(2, hours[0], "2026-02-14")],
                [delivery(1, hours[1], "2026-02-15"), delivery(1, hours[2], "2026-02-16"), delivery(1, hours[2], "2026-02-16"), delivery(3, hours[3], "2026-02-16")])
    assert sorted((r.date.day, r.lines) for r in views.daily(spark).collect()) == [(14, 1), (16, 2)]
    assert views.deliveries(spark).count() == 5
