"""Outcomes of advice, prices and openings, and sales delivered twice, worked out once more row by row."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tavola.operators import feed_health, menu, outcomes
from tavola.plans import jobs
from tavola.session import materialize
from tavola.sources.sales import load_sales
from tavola.sources.tables import read_table

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return materialize(load_sales(spark, f"{data_dir}/odd"))


@pytest.fixture(scope="module")
def rows(sales):
    return sales.collect()


def by_key(df, *key):
    found = df.collect()
    out = {tuple(r[k] for k in key): tuple(v for k, v in r.asDict().items() if k not in key) for r in found}
    assert len(out) == len(found)
    return out


def test_days_with_several_sources(spark, sales):
    made = [("feed", "1", "A", 1), ("feed", "2", "A", 1), ("feed", "3", None, 2), ("csv", "a#b.csv#1", "A", 1), ("csv", "a#b.csv#2", "B", 1), ("xlsx", "x.xlsx#1", None, 2)]
    price, day = Decimal(2), dt.date(2026, 1, 5)
    table = [(c, ref, 1, day, item, None, n, price, n * price) for c, ref, item, n in made] + [("feed", "9", 1, day + DAY, "A", None, 1, price, price)] * 2
    got = by_key(feed_health.double_counted_sales(spark.createDataFrame(table, sales.schema)), "store_id", "date", "channel", "source")
    assert got == {(1, day, "feed", "feed"): (3, 3, 8, 3), (1, day, "csv", "a#b.csv"): (3, 2, 4, 1), (1, day, "xlsx", "x.xlsx"): (3, 1, 4, 1)}


def test_growth_of_comparable_stores(spark, data_dir, sales, rows):
    stores = read_table(spark, f"{data_dir}/odd", "stores")
    monthly = defaultdict(Decimal)
    for r in rows:
        monthly[r.store_id, r.date.replace(day=1)] += r.revenue
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for s in stores.collect():
        for n in range(11):
            month = dt.date(2025 + (n + 3) // 12, (n + 3) % 12 + 1, 1)
            earlier, end = month.replace(year=month.year - 1), (month + 31 * DAY).replace(day=1) - DAY
            if s.opened_on <= earlier and (s.closed_on is None or s.closed_on >= end) and {(s.store_id, month), (s.store_id, earlier)} <= monthly.keys():
                for key in (("country", s.country, month), ("chain", None, month)):
                    want[key] = [a + b for a, b in zip(want[key], (1, monthly[s.store_id, month], monthly[s.store_id, earlier]))]
    got = by_key(outcomes.like_for_like_growth(sales, stores), "level", "country", "month")
    assert {k: list(v[:3]) for k, v in got.items()} == want and want
    assert all(growth == pytest.approx(float((now - before) / before * 100)) for _, now, before, growth in got.values())


def test_price_changes(spark, data_dir, sales, rows):
    """The given prices hardly ever hold for weeks, so a dish with three steady prices is made up."""
    dishes = read_table(spark, f"{data_dir}/odd", "menu_dishes")
    dish = dishes.where("item_name is not null").orderBy("dish_id").first()
    start = dt.date(2025, 3, 3)
    made = [("feed", f"x{i}", 99, start + i * DAY, dish.item_name.upper() + " ", None, q, Decimal(p), q * Decimal(p)) for i in range(0, 120, 2)
            for q, p in ((3 + i // 40, 4 + i // 40), (1, 9), (-1, 50), (2, 0))]
    table = [tuple(r) for r in rows] + made
    form = lambda s: " ".join(unicodedata.normalize("NFC", s).split()).lower()
    ids = {}
    for d in sorted(dishes.where("item_name is not null").collect(), key=lambda d: -d.dish_id):
        ids[form(d.item_name)] = d.dish_id
    sold, sums = defaultdict(Counter), defaultdict(lambda: [0, Decimal(0)])
    for r in table:
        _, _, store, date, item, _, quantity, price, revenue = r
        if item is not None and form(item) in ids:
            key = store, ids[form(item)], date
            sums[key] = [sums[key][0] + quantity, sums[key][1] + revenue]
            if quantity > 0 and price > 0:
                sold[key][price] += quantity
    price = {k: max(c.items(), key=lambda v: (v[1], v[0]))[0] for k, c in sold.items()}
    want = {}
    for store, dish_id, date in price:
        span = lambda of, days: [of[store, dish_id, date + n * DAY] for n in days if (store, dish_id, date + n * DAY) in of]
        old, new = set(span(price, range(-28, 0))), set(span(price, range(28)))
        if dt.date(2024, 4, 1) <= date <= dt.date(2026, 2, 2) and len(old) == len(new) == 1 and old != new:
            before, after = ([sum(v) for v in zip((0, Decimal(0)), *span(sums, days))] for days in (range(-28, 0), range(28)))
            want[store, dish_id, date] = (*old, *new, before[0], after[0], before[1], after[1])
    changes = outcomes.price_change_effects(spark.createDataFrame(table, sales.schema), dishes)
    got = by_key(changes, "store_id", "dish_id", "change_date")
    assert {k: v[:6] for k, v in got.items()} == want and (99, dish.dish_id, start + 40 * DAY) in want
    old, new, before, after, *_, elasticity = got[99, dish.dish_id, start + 40 * DAY]
    assert elasticity == pytest.approx((after - before) / before / float((new - old) / old))


def test_days_are_not_shuffled_once_per_window_for_advice(spark):
    lines = spark.createDataFrame([(1, dt.date(2025, 5, 20), "A", 2, Decimal(3), Decimal(6))],
                                  "store_id bigint, date date, item_name string, quantity bigint, unit_price decimal(18,4), revenue decimal(38,4)")
    plan = outcomes.advice_outcomes(lines, "2025-06-01", "2025-06-15")._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*window_end[^)]*item_name[^\n]*\n[^\n]*partial_sum", plan)


def test_outcomes_of_advice(spark, data_dir):
    lines = materialize(jobs.item_lines(spark, f"{data_dir}/odd"))
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 15)
    rows = lines.where("item_name is not null").collect()
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0, 0, 0])
    for end in (first, first + 7 * DAY, last):
        held = {name: defaultdict(list) for name in ("before", "after")}
        for r in rows:
            if -28 < (r.date - end).days <= 28:
                held["before" if r.date <= end else "after"][r.store_id, r.item_name].append(r)
        window = lines.where(f"date between date'{end - 27 * DAY}' and date'{end}'")
        actions = defaultdict(set)
        for r in menu.menu_recommendations(window).collect():
            actions[r.store_id, r.item_name].add(r.action)
        for (store, item), sold in held["before"].items():
            later = held["after"].get((store, item), [])
            case = (1, sum(r.revenue for r in sold), sum(r.revenue for r in later), sum(r.quantity for r in sold), sum(r.quantity for r in later), int(not later))
            for action in actions.get((store, item), {"none"}):
                want[store, end, action] = [a + b for a, b in zip(want[store, end, action], case)]
    got = by_key(outcomes.advice_outcomes(lines, str(first), str(last)), "store_id", "window_end", "action")
    assert {k: list(v[:6]) for k, v in got.items()} == want and len({a for *_, a in want}) > 2
