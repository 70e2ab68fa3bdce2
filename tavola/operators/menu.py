"""Menu analysis: item ranks, weekday pattern, category shares and recommendations.

Everything here starts from one rollup of the sales lines to ``(keys, item, weekday)`` (and
``(keys, category)`` for shares). Only that step reads the fact table; its partial
aggregation shrinks a store's data to its menu before the shuffle, so a store holding a
third of the chain's rows produces no more shuffled rows than its menu size. Windows then
run over item-level rows, whose count per group is bounded by the menu.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.ranking import mean_position_rank
from tavola.functions.text import fixed_2dp, fixed_1dp
from tavola.operators.common import by_window, share_1dp
from tavola.operators.order_statistics import median, sorted_counts, with_mean_rank
from tavola.session import materialize

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
WEEKEND_THRESHOLD = 2.0
DEFAULT_BY = ("store_id",)


def named(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("item_name").isNotNull())


def daily_rollup(lines: DataFrame, by: Sequence[str] = DEFAULT_BY, named_only: bool = True) -> DataFrame:
    """Lines summed per ``(keys, item, date)``: revenue, quantity, price sum, line count.

    Every item table can be derived from this one aggregate, so a job that needs several of
    them can compute it once and read it from each branch. ``lines`` may be a
    :func:`sales_rollup`, whose categories are then summed up.
    """
    return _summed(named(lines) if named_only else lines, [*by, "item_name", "date"])


def sales_rollup(lines: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Lines summed per ``(keys, item, category, date)``, unnamed items included.

    The weekly figures, the chart tables, the menu analysis and the posts all follow from
    it, so a run that makes all of them reads the sales once.
    """
    return _summed(lines, [*by, "item_name", "category", "date"])


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    price, count = (("price_sum", F.sum("lines")) if "price_sum" in rows.columns
                    else ("unit_price", F.count(F.lit(1))))
    return rows.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
                                   F.sum(price).alias("price_sum"), count.alias("lines"))


def _named_rollup(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    per_day = "price_sum" in lines.columns and "category" not in lines.columns
    return named(lines) if per_day else daily_rollup(lines, by)


def item_performance(lines: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Per group and named item: revenue, quantity, mean price, days sold and ranks.

    ``avg_price`` is the plain mean of line prices (not weighted by quantity); ``days_sold``
    counts distinct dates, zero-quantity lines included. ``pos`` orders items by revenue
    descending, ties by name. Accepts sales lines or their :func:`daily_rollup`.
    """
    rollup = _named_rollup(lines, by)
    per_item = (rollup.groupBy(*by, "item_name")
                .agg(F.sum("revenue").alias("total_revenue"),
                     F.sum("quantity").alias("total_quantity"),
                     (F.sum("price_sum").cast("double") / F.sum("lines")).alias("avg_price"),
                     F.count(F.lit(1)).alias("days_sold")))
    if not by:
        return _ranked_in_many_tasks(per_item)
    order = by_window(by).orderBy(F.col("total_revenue").desc(), F.col("item_name").asc())
    return per_item.select(
        *by, "item_name", "total_revenue", F.col("total_quantity").cast("bigint").alias("total_quantity"),
        "avg_price", F.col("days_sold").cast("bigint").alias("days_sold"),
        mean_position_rank("total_revenue", by).alias("revenue_rank"),
        mean_position_rank("total_quantity", by).alias("volume_rank"),
        F.row_number().over(order).cast("bigint").alias("pos"),
    )


def _ranked_in_many_tasks(per_item: DataFrame) -> DataFrame:
    """The ranks of all items of the chain; a window over all rows would sort them in one task."""
    items = materialize(per_item.select("item_name", "total_revenue", F.col("total_quantity").cast("bigint").alias("total_quantity"),
                                        "avg_price", F.col("days_sold").cast("bigint").alias("days_sold")))
    ranked = with_mean_rank(with_mean_rank(items, "total_revenue", "revenue_rank"), "total_quantity", "volume_rank")
    places = sorted_counts(items.select((-F.col("total_revenue")).alias("turned"), "item_name"), ["turned", "item_name"])
    return ranked.join(places.select("item_name", (F.col("below") + 1).cast("bigint").alias("pos")), "item_name")


def weekday_cells(lines: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Long form ``(keys, item, dow, quantity)`` of named lines, one row per observed cell."""
    rollup = _named_rollup(lines, by)
    return (rollup.groupBy(*by, "item_name", F.weekday("date").alias("dow"))
            .agg(F.sum("quantity").alias("quantity")))


def day_patterns(lines: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Item × weekday pivot of summed quantity, Monday to Sunday.

    A weekday on which the group has some named line but this item has none holds 0; a
    weekday on which the group has no named line at all holds null. The pivot values are
    given, so no extra job discovers them.
    """
    cells = weekday_cells(lines, by)
    pivot = cells.groupBy(*by, "item_name").pivot("dow", list(range(7))).agg(F.first("quantity"))
    group = by_window(by)
    cols = []
    for i, day in enumerate(DAYS):
        seen = F.max(F.col(str(i)).isNotNull().cast("int")).over(group) == 1
        cols.append(F.when(seen, F.coalesce(F.col(str(i)), F.lit(0))).cast("bigint").alias(day))
    return pivot.select(*by, "item_name", *cols)


def weekday_heatmap(patterns: DataFrame, stores: DataFrame | None = None,
                    by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Long-form non-null pivot cells with the weekday's name in the store's language."""
    from tavola.functions.text import day_name, store_lang
    stacked = patterns.select(
        *by, "item_name",
        F.explode(F.array(*[F.struct(F.lit(i).alias("dow"), F.col(d).alias("quantity"))
                            for i, d in enumerate(DAYS)])).alias("c"))
    cells = stacked.select(*by, "item_name", F.col("c.dow").cast("int").alias("dow"),
                           F.col("c.quantity").alias("quantity")).where(F.col("quantity").isNotNull())
    if stores is not None:
        cells = cells.join(stores.select("store_id", store_lang(F.col("lang")).alias("lang")),
                           "store_id", "left")
    else:
        cells = cells.withColumn("lang", F.lit("en"))
    return cells.select(*by, "item_name", "dow", day_name(F.col("dow"), F.col("lang")).alias("day_name"),
                        "quantity")


def category_revenue(lines: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Per group and category: revenue, volume, distinct items and share of revenue."""
    per_cat = (lines.where(F.col("category").isNotNull()).groupBy(*by, "category")
               .agg(F.sum("revenue").alias("total_revenue"),
                    F.sum("quantity").cast("bigint").alias("total_quantity"),
                    F.count_distinct("item_name").cast("bigint").alias("item_count")))
    group = by_window(by)
    order = group.orderBy(F.col("total_revenue").desc(), F.col("category").asc())
    return per_cat.select(
        *by, "category", "total_revenue", "total_quantity", "item_count",
        share_1dp(F.col("total_revenue"), F.sum("total_revenue").over(group)).alias("revenue_pct"),
        F.row_number().over(order).cast("bigint").alias("pos"))


def weekend_lift(patterns: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Per item, mean quantity per observed weekend weekday over mean per observed weekday.

    Observed weekdays are pivot columns that are not null for the group. A group lacking
    either kind of day has no rows. A weekday mean of exactly 0 is replaced by 1.
    """
    weekend, workdays = DAYS[5:], DAYS[:5]

    def stats(days):
        present = [F.col(d).isNotNull().cast("int") for d in days]
        total = sum((F.coalesce(F.col(d), F.lit(0)).cast("double") for d in days), F.lit(0.0))
        count = sum(present, F.lit(0))
        return total, count

    e_sum, e_cnt = stats(weekend)
    w_sum, w_cnt = stats(workdays)
    out = (patterns.select(*by, "item_name", e_sum.alias("e_sum"), e_cnt.alias("e_cnt"),
                           w_sum.alias("w_sum"), w_cnt.alias("w_cnt"))
           .where((F.col("e_cnt") > 0) & (F.col("w_cnt") > 0)))
    weekend_avg = F.col("e_sum") / F.col("e_cnt").cast("double")
    weekday_avg = F.col("w_sum") / F.col("w_cnt").cast("double")
    return out.select(
        *by, "item_name", weekend_avg.alias("weekend_avg"), weekday_avg.alias("weekday_avg"),
        (weekend_avg / F.when(weekday_avg == 0.0, F.lit(1.0)).otherwise(weekday_avg)).alias("lift"))


def best_worst_items(performance: DataFrame, by: Sequence[str] = DEFAULT_BY, size: int = 3) -> DataFrame:
    """The first and last ``size`` items by revenue, both listed best first."""
    n = F.count(F.lit(1)).over(by_window(by))
    ranked = performance.withColumn("n", n)
    best = (ranked.where(F.col("pos") <= size)
            .select(*by, F.lit("best").alias("section"), F.col("pos").alias("rank_in_section"),
                    "item_name", "total_revenue", "total_quantity"))
    worst = (ranked.where(F.col("pos") >= F.greatest(F.lit(1), F.col("n") - (size - 1)))
             .select(*by, F.lit("worst").alias("section"),
                     (F.col("pos") - F.greatest(F.lit(1), F.col("n") - (size - 1)) + 1)
                     .cast("bigint").alias("rank_in_section"),
                     "item_name", "total_revenue", "total_quantity"))
    return best.unionByName(worst)


def recommendations(performance: DataFrame, lift: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Ordered promote / discount / remove advice per group.

    With ``n`` items ordered by revenue (ties by name) and ``k = max(1, n // 3)``: the first
    ``k`` are promoted; the last ``k`` are marked ``remove`` when their quantity is below half
    the exact median item quantity, else ``discount``; then every item whose weekend lift is
    above 2.0 is promoted for weekends, in name order. The rules are independent, so an item
    may appear more than once. ``seq`` numbers the rows.
    """
    if by:
        group = by_window(by)
        perf = (performance.withColumn("n", F.count(F.lit(1)).over(group))
                .withColumn("median_qty", F.percentile(F.col("total_quantity").cast("double"), F.lit(0.5)).over(group)))
    else:
        performance = materialize(performance)
        perf = performance.withColumns({"n": performance.select(F.count("*")).scalar(),
                                        "median_qty": median(performance, "total_quantity").select("median").scalar()})
    k = F.greatest(F.lit(1), F.floor(F.col("n") / 3))
    revenue = F.col("total_revenue").cast("double")
    qty = F.col("total_quantity").cast("string")
    top = (perf.where(F.col("pos") <= k)
           .select(*by, F.lit(1).alias("rule"), F.col("pos").alias("ord"), F.lit("promote").alias("action"),
                   "item_name",
                   F.concat(F.lit("Top revenue: €"), fixed_2dp(revenue), F.lit(", "), qty, F.lit(" sold"))
                   .alias("reason")))
    low = F.col("total_quantity") < F.col("median_qty") * 0.5
    bottom = (perf.where(F.col("pos") > F.col("n") - k)
              .select(*by, F.lit(2).alias("rule"), F.col("pos").alias("ord"),
                      F.when(low, F.lit("remove")).otherwise(F.lit("discount")).alias("action"),
                      "item_name",
                      F.when(low, F.concat(F.lit("Low volume ("), qty, F.lit(") and low revenue (€"),
                                           fixed_2dp(revenue), F.lit(")")))
                      .otherwise(F.concat(F.lit("Below average revenue (€"), fixed_2dp(revenue),
                                          F.lit("), decent volume ("), qty, F.lit(")")))
                      .alias("reason")))
    name_order = F.row_number().over(by_window(by).orderBy("item_name"))
    weekend = (lift.where(F.col("lift") > WEEKEND_THRESHOLD)
               .select(*by, F.lit(3).alias("rule"), name_order.alias("ord"), F.lit("promote").alias("action"),
                       "item_name",
                       F.concat(F.lit("Sells "), fixed_1dp(F.col("lift")),
                                F.lit("x more on weekends — great for weekend specials")).alias("reason")))
    advice = top.unionByName(bottom).unionByName(weekend)
    seq = F.row_number().over(by_window(by).orderBy("rule", "ord"))
    return advice.select(*by, seq.cast("bigint").alias("seq"), "action", "item_name", "reason")


def menu_recommendations(lines: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Recommendations straight from sales lines (or their daily rollup), through one rollup."""
    rollup = _named_rollup(lines, by)
    return recommendations(item_performance(rollup, by), weekend_lift(day_patterns(rollup, by), by), by)


def weekend_lift_chain(lift: DataFrame) -> DataFrame:
    """Per item across stores: how many stores have a lift row, how many qualify, the best."""
    return (lift.groupBy("item_name")
            .agg(F.count(F.lit(1)).alias("stores"),
                 F.count_if(F.col("lift") > WEEKEND_THRESHOLD).alias("weekend_stores"),
                 F.max("lift").alias("max_lift"),
                 F.min(F.struct(F.lit(0.0) - F.col("lift"), F.col("store_id")))["store_id"].alias("max_lift_store"))
            .select("item_name", F.col("stores").cast("bigint"), F.col("weekend_stores").cast("bigint"),
                    "max_lift", "max_lift_store"))


def rolling_windows(lines: DataFrame, first_end="2026-01-04", last_end="2026-03-01", days: int = 28) -> DataFrame:
    """Each row once per Sunday ``window_end`` whose ``days``-day window contains its date.

    A row belongs to at most ``ceil(days / 7)`` windows, a fixed fan-out; pass the daily
    rollup rather than raw lines so the fan-out applies to day-level rows.
    """
    from tavola.operators.common import as_date
    first, last = as_date(first_end), as_date(last_end)
    sunday = F.date_add(F.col("date"), 6 - F.weekday(F.col("date")))
    ends = F.sequence(sunday, F.date_add(sunday, ((days - 1) // 7) * 7), F.expr("interval 7 days"))
    return (lines.withColumn("window_end", F.explode(ends))
            .where(F.col("window_end").between(first, last)
                   & (F.col("date") >= F.date_sub(F.col("window_end"), days - 1))))
