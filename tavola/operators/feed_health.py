"""Reports on the delivery system itself: repeats, corrections, lateness, restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tavola.functions.parsing import month_start, utc_date, utc_day_start, week_monday
from tavola.operators.common import as_date, zero_revenue
from tavola.sources import till_feed

COMPARED_FIELDS = ["date", "till", "item_name", "category", "quantity", "unit_price"]


def delivery_repeats(feed: DataFrame) -> DataFrame:
    """Per store: deliveries, lines, exact repeats, resent lines and corrected lines.

    One shuffle keyed by ``(store, line)``: each line's distinct arrival times and distinct
    field versions are small sets (a line has a handful of deliveries), so their sizes give
    the resend and correction flags; the per-store sums run on one row per line.
    """
    version = F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0002")) for c in COMPARED_FIELDS])
    per_line = (feed.groupBy("store_id", "line_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.size(F.collect_set("arrived_at")).alias("arrivals"),
                     (F.size(F.collect_set(F.xxhash64(version))) > 1).alias("corrected")))
    return (per_line.groupBy("store_id")
            .agg(F.sum("rows").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).alias("lines"),
                 (F.sum("rows") - F.sum("arrivals")).cast("bigint").alias("exact_repeats"),
                 F.count_if(F.col("arrivals") >= 2).alias("resent_lines"),
                 F.count_if(F.col("corrected")).alias("corrected_lines")))


def late_arrivals(lines_with_arrival: DataFrame) -> DataFrame:
    """Per store and sales month: how many clean lines arrived on time or 2-7, 8-30, >30 days late."""
    lag = F.datediff(utc_date("arrived_at"), F.col("date"))
    rows = lines_with_arrival.select("store_id", month_start("date").alias("month"), lag.alias("lag"))
    return (rows.groupBy("store_id", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("lag") <= 1).alias("on_time"),
                 F.count_if(F.col("lag").between(2, 7)).alias("late_2_7"),
                 F.count_if(F.col("lag").between(8, 30)).alias("late_8_30"),
                 F.count_if(F.col("lag") > 30).alias("late_over_30"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def sales_as_of(feed: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Clean lines exactly as known at ``as_of`` (UTC), with the arrival used."""
    return till_feed.clean_feed(feed, as_of=as_of, keep=("arrived_at",))


def weekly_restatements(feed: DataFrame, first_week="2024-03-04", last_week="2026-02-23",
                        cutoff_hours: int = 6) -> DataFrame:
    """Per store and week: Monday-morning revenue against the final figure.

    The preliminary view of week W is the feed as known at 06:00 UTC on the Monday after W.
    A delivery is in that view exactly when it arrived by the cutoff and the line's next
    delivery (if any) arrived after it; only the week of the delivery's own sales date can
    use it. So each delivery is tested once against one cutoff: a window per line finds the
    next arrival, and no per-week copy of the feed is made. The final view is the delivery
    with no next one, from the same window. Copies of a delivery are collapsed first by an
    aggregate that combines map-side, so the window per line only ever sees a line's few
    distinct deliveries, however many copies the feed holds.
    """
    nxt = F.lead("arrived_at").over(Window.partitionBy("line_id").orderBy("arrived_at"))
    d = (till_feed.clean_deliveries(feed).withColumn("next_arrival", nxt)
         .where(F.col("date").isNotNull())
         .withColumn("week_start", week_monday("date")))
    cutoff = utc_day_start(F.date_add("week_start", 7), cutoff_hours)
    prelim = (d.where((F.col("arrived_at") <= cutoff)
                      & (F.col("next_arrival").isNull() | (F.col("next_arrival") > cutoff)))
              .select("line_id", "week_start", F.col("store_id").alias("p_store"),
                      F.col("revenue").alias("p_rev"), F.col("quantity").alias("p_qty"),
                      F.col("unit_price").alias("p_price"), F.col("date").alias("p_date")))
    final = (d.where(F.col("next_arrival").isNull())
             .select("line_id", "week_start", F.col("store_id").alias("f_store"),
                     F.col("revenue").alias("f_rev"), F.col("quantity").alias("f_qty"),
                     F.col("unit_price").alias("f_price"), F.col("date").alias("f_date")))
    in_range = F.col("week_start").between(as_date(first_week), as_date(last_week))
    p, f = prelim.where(in_range).alias("p"), final.where(in_range).alias("f")
    # Keyed on line_id alone (the week test is a residual condition), so the join reuses the
    # window's partitioning by line_id instead of shuffling both views again.
    same_week = F.datediff(F.col("p.week_start"), F.col("f.week_start")) == 0
    both = (p.join(f, (F.col("p.line_id") == F.col("f.line_id")) & same_week, "full")
            .select(F.coalesce("p.week_start", "f.week_start").alias("week_start"),
                    "p_store", "p_rev", "p_qty", "p_price", "p_date",
                    "f_store", "f_rev", "f_qty", "f_price", "f_date"))
    in_p, in_f = F.col("p_store").isNotNull(), F.col("f_store").isNotNull()
    changed = ((F.col("p_qty") != F.col("f_qty")) | (F.col("p_price") != F.col("f_price"))
               | (F.col("p_date") != F.col("f_date")))
    out = (both.groupBy(F.coalesce("f_store", "p_store").alias("store_id"), "week_start")
           .agg(F.coalesce(F.sum("p_rev"), zero_revenue()).alias("preliminary_revenue"),
                F.coalesce(F.sum("f_rev"), zero_revenue()).alias("final_revenue"),
                F.count_if(in_f & ~in_p).alias("late_lines"),
                F.count_if(in_f & in_p & changed).alias("corrected_lines")))
    return out.select("store_id", "week_start", "preliminary_revenue", "final_revenue",
                      (F.col("final_revenue") - F.col("preliminary_revenue")).cast("decimal(38,4)").alias("difference"),
                      "late_lines", "corrected_lines")


def double_counted_sales(sales: DataFrame) -> DataFrame:
    """Per store, day and source: lines, revenue and ``repeated_lines``, for days that came from two or more sources.

    A source is a delivered file or the till feed. A line is repeated if another source of the day
    has one with the same item, category, quantity and price. Equal lines are counted
    first, so a day is compared by distinct lines.
    """
    file = F.when(F.col("channel") == "feed", F.lit("feed")).otherwise(F.regexp_replace("ref", "#[0-9]+$", ""))
    day, source, line = ["store_id", "date"], ["channel", "source"], ["item_name", "category", "quantity", "unit_price"]
    distinct = sales.withColumn("source", file).groupBy(*day, *source, *line).agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    elsewhere = F.count("*").over(Window.partitionBy(*day, *line)) > 1
    sums = (distinct.withColumn("repeated", F.when(elsewhere, F.col("lines")).otherwise(0)).groupBy(*day, *source)
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("repeated").alias("repeated_lines")))
    return (sums.withColumn("sources", F.count("*").over(Window.partitionBy(*day))).where("sources > 1")
            .select(*day, *source, "sources", "lines", "revenue", "repeated_lines"))
