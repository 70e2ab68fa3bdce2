"""Time series and mix reports over clean sales lines.

Each starts with a partial aggregate to a small grain (store-day, store-month, item-week...)
and does its windows, lags and joins on those rows only.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tavola.functions.parsing import month_start, week_monday
from tavola.operators.common import as_date, ratio_pct, share_1dp, zero_revenue


def _change_vs_previous(df: DataFrame, part: Sequence[str], period: str, step_back,
                        value: str = "revenue", name: str = "change_pct",
                        prev_name: str | None = None) -> DataFrame:
    """Attach the value of the period exactly one step earlier (null if that period is
    absent) and the percent change against it (null when the earlier value is not positive)."""
    w = Window.partitionBy(*part).orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    hit = prev_period == step_back(F.col(period))
    out = df.withColumn("_prev", F.when(hit, prev_value))
    out = out.withColumn(name, F.when(F.col("_prev") > 0,
                                      ratio_pct(F.col(value) - F.col("_prev"), F.col("_prev"))))
    if prev_name:
        return out.withColumnRenamed("_prev", prev_name)
    return out.drop("_prev")


def monthly_store_revenue(lines: DataFrame) -> DataFrame:
    """Per store and calendar month: revenue, volume, lines, days and month-over-month change."""
    monthly = (lines.groupBy("store_id", month_start("date").alias("month"))
               .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                    F.count(F.lit(1)).alias("lines"), F.count_distinct("date").cast("bigint").alias("days")))
    out = _change_vs_previous(monthly, ["store_id"], "month", lambda m: F.add_months(m, -1),
                              name="mom_change_pct")
    return out.select("store_id", "month", "revenue", "quantity", "lines", "days", "mom_change_pct")


def item_weekly_trend(lines: DataFrame) -> DataFrame:
    """Chain-wide per item and calendar week: revenue, quantity, stores, change vs the week before."""
    weekly = (lines.where(F.col("item_name").isNotNull())
              .groupBy("item_name", week_monday("date").alias("week_start"))
              .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                   F.count_distinct("store_id").cast("bigint").alias("stores")))
    out = _change_vs_previous(weekly, ["item_name"], "week_start", lambda w: F.date_sub(w, 7),
                              prev_name="prev_revenue")
    return out.select("item_name", "week_start", "revenue", "quantity", "stores", "prev_revenue", "change_pct")


def category_share_trend(lines: DataFrame) -> DataFrame:
    """Per store, calendar week and category: revenue and its share of the week's revenue."""
    per = (lines.where(F.col("category").isNotNull())
           .groupBy("store_id", week_monday("date").alias("week_start"), "category")
           .agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("store_id", "week_start"))
    return per.withColumn("share_pct", share_1dp(F.col("revenue"), total))


def category_weekday_profile(lines: DataFrame) -> DataFrame:
    """Chain-wide per category and weekday: quantity, revenue and the weekday's quantity share."""
    per = (lines.where(F.col("category").isNotNull())
           .groupBy("category", F.weekday("date").alias("dow"))
           .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.sum("revenue").alias("revenue")))
    total = F.sum("quantity").over(Window.partitionBy("category"))
    return per.select("category", F.col("dow").cast("int"), "quantity", "revenue",
                      F.when(total != 0, F.col("quantity").cast("double") / total.cast("double")).alias("qty_share"))


def till_revenue_share(lines: DataFrame) -> DataFrame:
    """Per store and till: revenue, quantity, lines and share of the store's revenue."""
    per = (lines.groupBy("store_id", "till")
           .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                F.count(F.lit(1)).alias("lines")))
    total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return per.withColumn("share_pct", F.when(total > 0, ratio_pct(F.col("revenue"), total)))


def top_items(lines: DataFrame, start="2026-02-02", end="2026-03-01", limit: int = 10,
              by: Sequence[str] = ("store_id",)) -> DataFrame:
    """The ``limit`` best items by revenue per group in a date range (ties by name)."""
    per = (lines.where(F.col("item_name").isNotNull() & F.col("date").between(as_date(start), as_date(end)))
           .groupBy(*by, "item_name")
           .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity")))
    order = Window.partitionBy(*by).orderBy(F.col("revenue").desc(), F.col("item_name").asc())
    return (per.withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= limit)
            .select(*by, "rank", "item_name", "revenue", "quantity"))


def country_category_rollup(lines: DataFrame, stores: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue by country and category with country subtotals and a chain total, one ROLLUP.

    Lines are summed per store and category first, so the join with the stores and the
    rollup run on a few rows per store, not on a dominant store's lines.
    """
    per_store = (lines.where(F.year("date") == year)
                 .groupBy("store_id", "category")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")))
    dated = per_store.join(stores.select("store_id", "country"), "store_id", "left")
    rolled = (dated.rollup("country", "category")
              .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                   F.count_distinct("store_id").cast("bigint").alias("stores"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("category"))
             .when(F.col("gid") == 1, F.lit("country")).otherwise(F.lit("total")))
    return (rolled.where((F.col("gid") != 0) | F.col("category").isNotNull())
            .select(level.alias("level"), "country", "category", "revenue", "quantity", "stores"))


def refund_summary(lines: DataFrame) -> DataFrame:
    """Per store and month: refund lines, units and value (lines with negative quantity)."""
    return (lines.where(F.col("quantity") < 0)
            .groupBy("store_id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("refund_lines"),
                 (-F.sum("quantity")).cast("bigint").alias("refund_units"),
                 (-F.sum("revenue")).cast("decimal(38,4)").alias("refund_value")))


def store_daily_revenue(lines: DataFrame) -> DataFrame:
    """A gap-free daily series per store from its first to its last sales date, zeros included.

    The calendar is generated per store (``sequence`` over its date range, bounded by the
    number of days, not by the data) and outer-joined to the day-level sums.
    """
    daily = (lines.groupBy("store_id", "date")
             .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
                  F.count(F.lit(1)).alias("lines")))
    span = daily.groupBy("store_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = span.select("store_id", F.explode(F.sequence("first", "last")).alias("date"))
    out = calendar.join(daily, ["store_id", "date"], "left")
    return out.select("store_id", "date", F.weekday("date").cast("int").alias("dow"),
                      F.coalesce("revenue", zero_revenue()).alias("revenue"),
                      F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def smoothed_daily_revenue(series: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponential smoothing of each store's gap-free daily revenue.

    level(first day) = revenue; level(t) = alpha × revenue(t) + (1 − alpha) × level(t − 1).
    A store's days are folded in one array, which holds one entry per calendar day.
    """
    days = F.array_sort(F.collect_list(F.struct("date", F.col("revenue").cast("double").alias("revenue"))))
    start = F.expr("cast(array() as array<double>)")

    def add(levels, day):
        before = F.coalesce(F.try_element_at(levels, F.lit(-1)), day["revenue"])
        return F.concat(levels, F.array(day["revenue"] * alpha + before * (1 - alpha)))

    stores = series.groupBy("store_id").agg(days.alias("days"))
    rows = F.explode(F.arrays_zip("days", F.aggregate("days", start, add).alias("levels")))
    return stores.select("store_id", rows.alias("d")).select("store_id", "d.days.date", "d.days.revenue", F.col("d.levels").alias("level"))


def revenue_anomalies(series: DataFrame, weeks: int = 8, k: float = 3.0) -> DataFrame:
    """Store days whose revenue is far from the median of the same weekday in prior weeks.

    The baseline is the ``weeks`` revenues on date−7, date−14, …; in a gap-free series these
    are the preceding rows of the same store and weekday. Median and median absolute
    deviation are computed on sorted arrays, JVM-side.
    """
    rows = series.select("store_id", "date", F.weekday("date").alias("dow"),
                         F.col("revenue").cast("double").alias("revenue"))
    w = Window.partitionBy("store_id", "dow").orderBy("date").rowsBetween(-weeks, -1)
    base = rows.withColumn("hist", F.collect_list("revenue").over(w)) \
        .withColumn("first_hist", F.first("date").over(w)) \
        .where((F.size("hist") == weeks) & (F.col("first_hist") == F.date_sub("date", 7 * weeks)))

    def median(arr):
        s = F.array_sort(arr)
        return (F.try_element_at(s, F.lit(weeks // 2)) + F.try_element_at(s, F.lit(weeks // 2 + 1))) / 2.0

    med = median(F.col("hist"))
    base = base.withColumn("median", med)
    base = base.withColumn("mad", median(F.transform("hist", lambda x: F.abs(x - F.col("median")))))
    limit = F.lit(k) * F.greatest(F.col("mad"), F.lit(0.05) * F.col("median"), F.lit(1.0))
    dev = F.col("revenue") - F.col("median")
    return (base.where(F.abs(dev) > limit)
            .select("store_id", "date", "revenue", "median", "mad",
                    F.when(dev > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction")))


def store_sales_gaps(lines: DataFrame, stores: DataFrame, first_day="2024-03-04", last_day="2026-03-01",
                     min_days: int = 3, channel: str = "feed") -> DataFrame:
    """Runs of ``min_days`` or more open days on which a store delivered no clean line.

    Open days come from a per-store calendar (bounded by the date range); quiet days are
    found with an anti join, and runs with the date-minus-row-number islands trick.
    """
    open_days = (stores.where(F.col("channel") == channel)
                 .select("store_id",
                         F.greatest("opened_on", as_date(first_day)).alias("a"),
                         F.least(F.coalesce("closed_on", as_date(last_day)), as_date(last_day)).alias("b"))
                 .where(F.col("a") <= F.col("b"))
                 .select("store_id", F.explode(F.sequence("a", "b")).alias("date")))
    sold = lines.select("store_id", "date").distinct()
    quiet = open_days.join(sold, ["store_id", "date"], "left_anti")
    island = F.date_sub("date", F.row_number().over(Window.partitionBy("store_id").orderBy("date")).cast("int"))
    runs = (quiet.withColumn("island", island)
            .groupBy("store_id", "island")
            .agg(F.min("date").alias("gap_start"), F.max("date").alias("gap_end"),
                 F.count(F.lit(1)).cast("int").alias("days")))
    return runs.where(F.col("days") >= min_days).select("store_id", "gap_start", "gap_end", "days")
