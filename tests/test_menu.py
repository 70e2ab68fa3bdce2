import pytest

from tavola.operators import menu

from .sample_sales import line, lines_df, sample_rows

EXPECTED = {
    # item: (revenue, quantity, revenue_rank, volume_rank, Monday..Sunday, lift)
    "Walnut Ravioli": (657.0, 73, 1, 4, [9] * 5 + [14] * 2, 14 / 9),
    "Plum Soda": (380.0, 190, 2, 1, [20] * 5 + [45] * 2, 2.25),
    "Leek Pie": (336.0, 84, 3, 3, [12] * 7, 1.0),
    "Pear Tart": (282.0, 47, 4, 5, [5] * 5 + [11] * 2, 2.2),
    "Mint Tea": (174.0, 116, 5, 2, [16] * 5 + [18] * 2, 1.125),
    "Beet Soup": (165.0, 33, 6, 6, [5] * 5 + [4] * 2, 0.8),
}


@pytest.fixture(scope="module")
def sample(spark):
    return lines_df(spark, sample_rows())


def test_item_performance_and_ranks(sample):
    rows = {r.item_name: r for r in menu.item_performance(sample).collect()}
    assert set(rows) == set(EXPECTED)
    for item, (rev, qty, rr, vr, _, _) in EXPECTED.items():
        r = rows[item]
        assert (float(r.total_revenue), r.total_quantity, r.revenue_rank, r.volume_rank) == (rev, qty, rr, vr)
        assert r.days_sold == 14 and r.pos == rr


def test_day_patterns_and_lift(sample):
    pats = {r.item_name: [r[d] for d in menu.DAYS] for r in menu.day_patterns(sample).collect()}
    lift = {r.item_name: r.lift for r in menu.weekend_lift(menu.day_patterns(sample)).collect()}
    for item, (*_, days, lf) in EXPECTED.items():
        assert pats[item] == days
        assert lift[item] == pytest.approx(lf, abs=1e-4)


def test_category_shares(sample):
    cats = {r.category: (float(r.total_revenue), r.item_count, r.revenue_pct, r.pos)
            for r in menu.category_revenue(sample).collect()}
    assert cats == {"Pasta": (657.0, 1, 32.9, 1), "Bakery": (618.0, 2, 31.0, 2), "Drinks": (554.0, 2, 27.8, 3), "Soup": (165.0, 1, 8.3, 4)}


def test_mean_price_is_not_rounded(spark):
    rows = []
    for i in range(7):
        line(rows, i, 1, "2026-02-16", "A", 1, 1 if i else 2)
    assert menu.item_performance(lines_df(spark, rows)).first().avg_price == pytest.approx(8 / 7, rel=1e-12)


def test_recommendations_in_order(sample):
    recs = [(r.action, r.item_name) for r in menu.menu_recommendations(sample).orderBy("seq").collect()]
    assert recs == [("promote", "Walnut Ravioli"), ("promote", "Plum Soda"), ("discount", "Mint Tea"), ("remove", "Beet Soup"),
                    ("promote", "Pear Tart"), ("promote", "Plum Soda")]
    reasons = {r.seq: r.reason for r in menu.menu_recommendations(sample).collect()}
    assert reasons[1] == "Top revenue: €657.00, 73 sold"
    assert reasons[3] == "Below average revenue (€174.00), decent volume (116)"
    assert reasons[4] == "Low volume (33) and low revenue (€165.00)"
    assert reasons[5] == "Sells 2.2x more on weekends — great for weekend specials"


def test_mean_position_ranks_with_ties(spark):
    rows = []
    for i, q in enumerate([9, 9, 9, 5, 5, 1]):
        line(rows, i, 1, "2026-02-16", f"i{i}", q, 1)
    ranks = sorted((r.total_quantity, r.volume_rank) for r in menu.item_performance(lines_df(spark, rows)).collect())
    assert [r for _, r in sorted(ranks, key=lambda x: -x[0])] == [2, 2, 2, 4, 4, 6]


@pytest.mark.parametrize("n,k", [(1, 1), (2, 1), (5, 1), (6, 2)])
def test_top_count(spark, n, k):
    rows = []
    for i in range(n):
        line(rows, i, 1, "2026-02-16", f"i{i}", 1, 10 - i)
    recs = menu.menu_recommendations(lines_df(spark, rows)).where("reason like 'Top%'").count()
    assert recs == k


def test_missing_weekdays_and_lift(spark):
    rows = []
    line(rows, 1, 1, "2026-02-16", "A", 1, 1)   # Monday
    line(rows, 2, 1, "2026-02-21", "A", 3, 1)   # Saturday
    line(rows, 3, 1, "2026-02-16", "B", 2, 1)
    line(rows, 4, 1, "2026-02-21", "B", 4, 1)
    line(rows, 5, 1, "2026-02-21", "C", 3, 1)
    df = lines_df(spark, rows)
    pats = {r.item_name: r.asDict() for r in menu.day_patterns(df).collect()}
    assert pats["C"]["monday"] == 0 and pats["C"]["tuesday"] is None and pats["A"]["saturday"] == 3
    lift = {r.item_name: r.lift for r in menu.weekend_lift(menu.day_patterns(df)).collect()}
    assert lift == {"A": 3.0, "B": 2.0, "C": 3.0}
    promoted = [r.item_name for r in menu.menu_recommendations(df).where("reason like 'Sells%'").orderBy("seq").collect()]
    assert promoted == ["A", "C"]


def test_single_item_is_top_and_bottom(spark):
    rows = []
    line(rows, 1, 1, "2026-02-16", "A", 5, 1)
    recs = [r.action for r in menu.menu_recommendations(lines_df(spark, rows)).orderBy("seq").collect()]
    assert recs == ["promote", "discount"]


def test_zero_total_shares(spark):
    rows = []
    line(rows, 1, 1, "2026-02-16", "A", 0, 1, category="X")
    line(rows, 2, 1, "2026-02-16", "B", 0, 1, category="Y")
    assert {r.revenue_pct for r in menu.category_revenue(lines_df(spark, rows)).collect()} == {0.0}


def test_rolling_recommendations_equal_per_window_runs(spark, sf001):
    from tavola.plans import jobs
    history = jobs.recommendations_history(spark, sf001)
    lines = jobs.clean_lines(spark, sf001)
    for end in ["2026-01-04", "2026-02-08", "2026-03-01"]:
        window = lines.where(f"date between date_sub('{end}', 27) and '{end}'")
        want = sorted(tuple(r) for r in menu.menu_recommendations(window).collect())
        got = sorted(tuple(r) for r in history.where(f"window_end = '{end}'").drop("window_end").collect())
        assert got == want
