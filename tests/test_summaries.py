import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tavola.operators import approx
from tavola.plans import jobs
from tavola.streaming import upsert
from tavola.streaming.feed import _match
from tavola.streaming.upsert import SalesLineTable
from tavola.sources.tables import FEED_SCHEMA, read_table


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return jobs.clean_lines(spark, sf001).cache()


def test_smoothing_matches_recursion(spark, sf001):
    series = jobs.store_daily_revenue(spark, sf001)
    got = jobs.smoothed_daily_revenue(spark, sf001).toPandas().sort_values(["store_id", "date"])
    for store, part in got.groupby("store_id"):
        level = None
        for rev, lv in zip(part["revenue"], part["level"]):
            level = rev if level is None else 0.3 * rev + 0.7 * level
            assert lv == pytest.approx(level, rel=1e-9, abs=1e-9)
    assert len(got) == series.count()


def test_approx_distinct_within_tolerance(spark, lines):
    est = approx.distinct_items(lines)
    exact = (lines.where("item_name is not null").groupBy("store_id", F.trunc("date", "month").alias("month"))
             .agg(F.count_distinct("item_name").alias("exact")))
    for r in est.join(exact, ["store_id", "month"]).collect():
        if r.exact < 20:
            assert r.items == r.exact
        assert abs(r.items - r.exact) <= 0.05 * r.exact


def test_approx_median_position(spark, lines):
    from tavola.operators import menu
    perf = menu.item_performance(lines)
    for r in approx.median_quantity(perf).collect():
        values = sorted(x.total_quantity for x in perf.where(F.col("store_id") == r.store_id).collect())
        n = len(values)
        assert r.n == n
        middle = (n + 1) / 2
        slack = max(1, math.ceil(0.01 * n))
        positions = [i + 1 for i, v in enumerate(values) if v == r.median_qty]
        assert any(abs(p - middle) <= slack for p in positions)


def test_approx_quantile_positions(spark, sf001):
    series = jobs.store_daily_revenue(spark, sf001)
    for r in jobs.approx_revenue_quantiles(spark, sf001).collect():
        values = sorted(float(x.revenue) for x in series.where(F.col("store_id") == r.store_id).collect())
        assert r.days == len(values)
        for q, got in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * len(values))
            slack = math.ceil(0.01 * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= slack for p in positions)


def test_top_items_exact_share(spark, lines):
    got = {r.item_name: r.est_share for r in approx.top_items(lines).collect()}
    units = (lines.where("item_name is not null and quantity > 0").groupBy("item_name").agg(F.sum("quantity").alias("u"))
             .toPandas())
    share = units.set_index("item_name")["u"] / units["u"].sum() * 100
    assert set(got) == set(share[share >= 1.0].index)
    for item, s in got.items():
        assert s == pytest.approx(share[item])


def test_upsert_equals_clean_lines(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "till_feed")
    table = SalesLineTable(str(tmp_path / "lines"))
    assert table.merge(spark, feed, until_day="2025-01-31")
    assert table.merge(spark, feed)
    day = table.last_day(spark)
    assert not table.merge(spark, feed)
    assert table.last_day(spark) == day
    got = table.table(spark)
    want = jobs.clean_lines(spark, sf001, keep=("arrived_at", "deliveries"))
    assert got.exceptAll(want.select(got.columns)).count() == 0
    assert want.select(got.columns).exceptAll(got).count() == 0


def test_merges_rewrite_only_their_ranges_and_can_be_repeated(spark, tmp_path, monkeypatch):
    def delivered(*rows):  # made-up deliveries: line, day of arrival, quantity
        return spark.createDataFrame([(i, 1, dt.datetime(2026, 1, day, 12), "T1", "2026-01-01", "Tea", "C", str(n), "2", "pos", "R")
                                      for i, day, n in rows], FEED_SCHEMA)

    def files(number):
        return {f.name for f in (tmp_path / "lines" / f"id_range={number}").glob("*.parquet")}

    table = SalesLineTable(str(tmp_path), ids_per_range=10)
    feed = delivered((1, 1, 1), (11, 1, 1), (25, 1, 1))
    assert table.merge(spark, feed)
    before = [files(n) for n in range(3)]
    feed = feed.unionByName(delivered((2, 2, 5), (25, 2, 7), (25, 3, 8), (25, 3, 8)))
    with monkeypatch.context() as broken:
        broken.setattr(SalesLineTable, "_record", lambda *_: 1 / 0)  # the run ends before the day is recorded
        with pytest.raises(ZeroDivisionError):
            table.merge(spark, feed.where("line_id > 20"))
    assert table.merge(spark, feed) and not table.merge(spark, feed)
    after = [files(n) for n in range(3)]
    assert after[1] == before[1] and after[0] != before[0] and after[2] != before[2]
    got = {(r.line_id, r.quantity, r.deliveries) for r in table.table(spark).collect()}
    assert got == {(1, 1, 1), (2, 5, 1), (11, 1, 1), (25, 8, 4)}


def test_a_merge_groups_only_lines_that_are_delivered_again(spark, tmp_path, monkeypatch):
    grouped = []

    def counted(rows, repeated, names, how):
        found = _match(rows, repeated, names, how)
        if how == "left_semi":
            grouped.append(found.count())
        return found

    monkeypatch.setattr(upsert, "_match", counted)
    feed = spark.createDataFrame([(i, 1, dt.datetime(2026, 1, day, 12), "T1", "2026-01-01", "Tea", "C", str(day), "2", "pos", "R")  # made-up deliveries
                                  for i, day in [*((i, 1) for i in range(50)), (7, 1), (8, 2), (60, 2)]], FEED_SCHEMA)
    table = SalesLineTable(str(tmp_path))
    assert table.merge(spark, feed, until_day="2026-01-01") and table.merge(spark, feed)
    assert grouped == [2, 2]
    got = {r.line_id: (r.quantity, r.deliveries) for r in table.table(spark).collect()}
    assert got == {i: (1, 1) for i in range(50)} | {7: (1, 2), 8: (2, 2), 60: (2, 1)}


def test_chain_recommendations_equal_single_group(spark, lines):
    from tavola.operators import menu
    chain = menu.menu_recommendations(lines, by=())
    as_one = menu.menu_recommendations(lines.withColumn("store_id", F.lit(0).cast("bigint"))).drop("store_id")
    assert sorted(tuple(r) for r in chain.collect()) == sorted(tuple(r) for r in as_one.collect())
