"""One function per job, each ``(spark, base) -> DataFrame`` over the tables in ``base``.

These are the entry points a scheduler calls. Each reads only the tables it needs, with their
declared schemas. Most return a lazy result; jobs that use one rollup several times compute it
at once and checkpoint it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.text import store_lang
from tavola.operators import approx, catalog, feed_health, menu, orders, outcomes, posts, render, trends, weekly
from tavola.operators import forecast as forecasting
from tavola.plans import menu_analysis as menu_plan
from tavola.plans import refresh as refreshing
from tavola.plans import sales_mart
from tavola.plans import weekly_report as weekly_plan
from tavola.plans.documents import read_documents
from tavola.sources import csv_exports, losses, sales, sales_table, till_feed, workbooks
from tavola.session import materialize, scratch_path
from tavola.sources.tables import read_table
from tavola.streaming.upsert import SalesLineTable

WEEK_END = "2026-02-22"


def clean_lines(spark: SparkSession, base: str, keep=(), fields=till_feed.RAW_FIELDS) -> DataFrame:
    """Clean sales lines of the till feed (latest delivery per line, parsed, bad dates dropped)."""
    return till_feed.clean_feed(read_table(spark, base, "till_feed"), keep=keep, fields=fields)


def item_lines(spark: SparkSession, base: str) -> DataFrame:
    """Clean lines without till and category, for reports on items and stores only."""
    return clean_lines(spark, base, fields=till_feed.SALES_FIELDS)


def clean_till_feed(spark: SparkSession, base: str) -> DataFrame:
    return clean_lines(spark, base)


def weekly_metrics(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_metrics(item_lines(spark, base), WEEK_END).select(
        "store_id", *weekly.METRIC_COLUMNS)


def split_weeks(spark: SparkSession, base: str) -> DataFrame:
    return weekly.split_weeks(item_lines(spark, base), WEEK_END).select(
        "line_id", "store_id", "date", "period")


def item_wow_change(spark: SparkSession, base: str) -> DataFrame:
    return weekly.item_wow_change(item_lines(spark, base), WEEK_END)


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return weekly.daily_revenue(item_lines(spark, base), WEEK_END)


def weekly_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_category_revenue(clean_lines(spark, base), WEEK_END)


def weekly_item_revenue(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_item_revenue(item_lines(spark, base), WEEK_END)


def weekly_metrics_all_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Every store's figures for every week, read back from the stored table."""
    path = scratch_path(spark, "weekly-figures")
    refreshing.write_weeks(weekly.weekly_metrics_all_weeks(item_lines(spark, base)), path)
    return refreshing.read_weeks(spark, path)


def weekly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The weekly figures that the deliveries of one week changed, after a first run up to the Monday before."""
    inputs, folder = sales.read_inputs(spark, base), scratch_path(spark, "chain")
    refreshing.refresh(*inputs, folder, "2026-02-23 06:00:00")
    return refreshing.refresh(*inputs, folder, "2026-03-02 06:00:00")


def store_league_table(spark: SparkSession, base: str) -> DataFrame:
    return weekly.store_league_table(item_lines(spark, base), read_table(spark, base, "stores"), WEEK_END)


def item_performance(spark: SparkSession, base: str) -> DataFrame:
    return menu.item_performance(item_lines(spark, base))


def day_patterns(spark: SparkSession, base: str) -> DataFrame:
    return menu.day_patterns(item_lines(spark, base))


def weekday_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return menu.weekday_heatmap(menu.day_patterns(clean_lines(spark, base)), read_table(spark, base, "stores"))


def category_revenue(spark: SparkSession, base: str) -> DataFrame:
    return menu.category_revenue(clean_lines(spark, base))


def weekend_lift(spark: SparkSession, base: str) -> DataFrame:
    return menu.weekend_lift(menu.day_patterns(item_lines(spark, base)))


def best_worst_items(spark: SparkSession, base: str) -> DataFrame:
    return menu.best_worst_items(menu.item_performance(item_lines(spark, base)))


def weekend_lift_chain(spark: SparkSession, base: str) -> DataFrame:
    return menu.weekend_lift_chain(weekend_lift(spark, base))


def recommendations_history(spark: SparkSession, base: str) -> DataFrame:
    covered = item_lines(spark, base).where("date between date'2025-12-08' and date'2026-03-01'")
    windows = menu.rolling_windows(materialize(menu.daily_rollup(covered)), "2026-01-04", "2026-03-01", 28)
    out = menu.menu_recommendations(windows, by=("store_id", "window_end"))
    return out.select("store_id", "window_end", "seq", "action", "item_name", "reason")


def monthly_store_revenue(spark: SparkSession, base: str) -> DataFrame:
    return trends.monthly_store_revenue(item_lines(spark, base))


def item_weekly_trend(spark: SparkSession, base: str) -> DataFrame:
    return trends.item_weekly_trend(item_lines(spark, base))


def category_share_trend(spark: SparkSession, base: str) -> DataFrame:
    return trends.category_share_trend(clean_lines(spark, base))


def category_weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    return trends.category_weekday_profile(clean_lines(spark, base))


def till_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return trends.till_revenue_share(clean_lines(spark, base))


def top_items_per_store(spark: SparkSession, base: str) -> DataFrame:
    return trends.top_items(item_lines(spark, base), "2026-02-02", "2026-03-01", 10)


def country_category_rollup(spark: SparkSession, base: str) -> DataFrame:
    return trends.country_category_rollup(clean_lines(spark, base), read_table(spark, base, "stores"), 2025)


def refund_summary(spark: SparkSession, base: str) -> DataFrame:
    return trends.refund_summary(item_lines(spark, base))


def store_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return trends.store_daily_revenue(item_lines(spark, base))


def smoothed_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return trends.smoothed_daily_revenue(store_daily_revenue(spark, base), 0.3)


def revenue_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return trends.revenue_anomalies(store_daily_revenue(spark, base))


def store_sales_gaps(spark: SparkSession, base: str) -> DataFrame:
    return trends.store_sales_gaps(clean_lines(spark, base), read_table(spark, base, "stores"))


def ingest_csv_exports(spark: SparkSession, base: str) -> DataFrame:
    return csv_exports.ingest_exports(read_table(spark, base, "export_files"))


def export_file_checks(spark: SparkSession, base: str) -> DataFrame:
    return csv_exports.export_file_checks(read_table(spark, base, "export_files"))


def ingest_workbooks(spark: SparkSession, base: str) -> DataFrame:
    return workbooks.ingest_workbooks(read_table(spark, base, "workbook_files"))


def workbook_checks(spark: SparkSession, base: str) -> DataFrame:
    return workbooks.workbook_checks(read_table(spark, base, "workbook_files")).drop("missing_columns")


def load_sales(spark: SparkSession, base: str) -> DataFrame:
    """The sales of all channels, written as the chain's sales table and read from it."""
    feed, exports, books = sales.read_inputs(spark, base)
    lines = sales.delivered_lines(feed, csv_exports.without_resends(exports), books)
    return sales_table.store_sales(lines, scratch_path(spark, "sales")).drop("month")


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return sales.quality_counts(*sales.read_inputs(spark, base))


def load_losses(spark: SparkSession, base: str) -> DataFrame:
    return losses.load_losses(*sales.read_inputs(spark, base))


def dish_sales_mart(spark: SparkSession, base: str) -> DataFrame:
    return sales_mart.build(sales.load_sales(spark, base), read_table(spark, base, "menu_dishes"), scratch_path(spark, "dish-sales"))


def _rollup_and_stores(spark: SparkSession, base: str):
    return materialize(menu.sales_rollup(sales.load_sales(spark, base))), read_table(spark, base, "stores")


def weekly_report(spark: SparkSession, base: str) -> DataFrame:
    return weekly_plan.weekly_report(*_rollup_and_stores(spark, base), None)


def weekly_report_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every store's weekly report file, as written and read back."""
    rollup, stores = _rollup_and_stores(spark, base)
    out = scratch_path(spark, "weekly-reports")
    weekly_plan.run(rollup, stores, out, WEEK_END)
    return _with_lang(read_documents(spark, f"{out}/documents"), stores)


def _with_lang(documents: DataFrame, stores: DataFrame) -> DataFrame:
    return documents.join(menu_plan.store_langs(stores), "store_id", "left").select(
        "store_id", F.coalesce("lang", F.lit("en")).alias("lang"), "text")


def weekly_report_text(spark: SparkSession, base: str) -> DataFrame:
    return weekly_plan.weekly_report_text(weekly_report(spark, base))


def weekly_order_metrics(spark: SparkSession, base: str) -> DataFrame:
    return orders.weekly_order_metrics(clean_lines(spark, base), read_table(spark, base, "receipt_lines"))


def order_value_spread(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_value_spread(item_lines(spark, base), read_table(spark, base, "receipt_lines"))


def dish_pairings(spark: SparkSession, base: str) -> DataFrame:
    return orders.dish_pairings(item_lines(spark, base), read_table(spark, base, "receipt_lines"),
                                read_table(spark, base, "menu_dishes"))


def chain_weekly_metrics(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekly_metrics(sales.load_sales(spark, base), WEEK_END, by=()).select(*weekly.METRIC_COLUMNS)


def menu_analysis(spark: SparkSession, base: str) -> DataFrame:
    return menu.menu_recommendations(materialize(menu.daily_rollup(sales.load_sales(spark, base))))


def menu_analysis_chain(spark: SparkSession, base: str) -> DataFrame:
    rollup = materialize(menu.daily_rollup(sales.load_sales(spark, base), by=()))
    return menu.menu_recommendations(rollup, by=())


def menu_report_text(spark: SparkSession, base: str) -> DataFrame:
    stores = read_table(spark, base, "stores")
    rollup = materialize(menu.sales_rollup(clean_lines(spark, base)))
    return menu_plan.menu_reports(rollup, menu_plan.analysis_tables(rollup, stores), stores)


def menu_report_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every store's menu report file, as written and read back."""
    rollup, stores = _rollup_and_stores(spark, base)
    out = scratch_path(spark, "menu-reports")
    menu_plan.run(rollup, stores, out)
    return _with_lang(read_documents(spark, f"{out}/documents"), stores)


def menu_analysis_tables(spark: SparkSession, base: str) -> DataFrame:
    """The menu analysis' stored tables, read back cell by cell."""
    out = scratch_path(spark, "menu-tables")
    menu_plan.run(*_rollup_and_stores(spark, base), out)
    return menu_plan.read_cells(spark, out)


def social_content(spark: SparkSession, base: str) -> DataFrame:
    stores = read_table(spark, base, "stores")
    return posts.social_content(sales.load_sales(spark, base), stores, read_table(spark, base, "dish_notes"),
                                read_table(spark, base, "post_templates"),
                                read_table(spark, base, "model_replies"))


def dish_descriptions(spark: SparkSession, base: str) -> DataFrame:
    return posts.dish_descriptions(read_table(spark, base, "menu_dishes"), read_table(spark, base, "dish_notes"))


def dish_posts(spark: SparkSession, base: str) -> DataFrame:
    return posts.dish_posts(read_table(spark, base, "menu_dishes"), read_table(spark, base, "dish_notes"),
                            read_table(spark, base, "post_templates"), read_table(spark, base, "model_replies"))


def generator_prompts(spark: SparkSession, base: str) -> DataFrame:
    """One generator request per store and post kind, with its prompt and request key.

    Stores sharing an item, language and post kind share one request (``request_key``), so
    the generator is asked once per key; answers are kept in the replies table.
    """
    stores = read_table(spark, base, "stores")
    picks = posts.item_picks(clean_lines(spark, base))
    per_store = stores.select("store_id", store_lang(F.col("lang")).alias("lang")).join(picks, "store_id", "inner")
    rows = per_store.select("store_id", "lang", F.explode(F.array(
        F.struct(F.lit("daily_special").alias("content_type"), F.col("daily_special").alias("item_name"),
                 F.lit(None).cast("bigint").alias("sold")),
        F.struct(F.lit("top_seller").alias("content_type"), F.col("top_seller").alias("item_name"), F.col("sold")),
        F.struct(F.lit("weekend_promo").alias("content_type"), F.col("weekend_promo").alias("item_name"),
                 F.lit(None).cast("bigint").alias("sold")))).alias("p")).select("store_id", "lang", "p.*")
    desc = posts.descriptions(read_table(spark, base, "dish_notes"))
    rows = rows.join(desc, ["item_name", "lang"], "left")
    return rows.select(
        "store_id", "content_type", "item_name", "lang",
        F.sha2(F.concat_ws("\u0001", "item_name", "lang", "content_type"), 256).alias("request_key"),
        posts.prompt_text(F.col("content_type"), F.col("item_name"),
                          F.coalesce("description", posts.default_description(F.col("content_type"))),
                          F.col("sold"), F.col("lang"), render.DEFAULT_BRAND).alias("prompt"))


def full_suite(spark: SparkSession, base: str) -> DataFrame:
    """Every store's documents from one load: weekly report, menu report and three posts."""
    rollup, stores = _rollup_and_stores(spark, base)
    report = weekly_plan.weekly_report(rollup, stores, None)
    weekly_docs = render.weekly_documents(report).select("store_id", F.lit("weekly_report").alias("name"), "text")
    menu_docs = menu_plan.menu_reports(rollup, menu_plan.analysis_tables(rollup, stores), stores)
    menu_docs = menu_docs.select("store_id", F.lit("menu_analysis").alias("name"), "text")
    post_docs = posts.social_content(rollup, stores, read_table(spark, base, "dish_notes"),
                                     read_table(spark, base, "post_templates"),
                                     read_table(spark, base, "model_replies"))
    post_docs = post_docs.select("store_id", F.concat(F.lit("social_"), "content_type").alias("name"), "text")
    return weekly_docs.unionByName(menu_docs).unionByName(post_docs)


def delivery_repeats_report(spark: SparkSession, base: str) -> DataFrame:
    return feed_health.delivery_repeats(read_table(spark, base, "till_feed"))


def late_arrivals_report(spark: SparkSession, base: str) -> DataFrame:
    return feed_health.late_arrivals(clean_lines(spark, base, keep=("arrived_at",)))


def sales_as_of(spark: SparkSession, base: str) -> DataFrame:
    return feed_health.sales_as_of(read_table(spark, base, "till_feed"), "2026-01-01 00:00:00")


def double_counted_sales(spark: SparkSession, base: str) -> DataFrame:
    return feed_health.double_counted_sales(sales.load_sales(spark, base))


def like_for_like_growth(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.like_for_like_growth(sales.load_sales(spark, base), read_table(spark, base, "stores"))


def price_change_effects(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.price_change_effects(sales.load_sales(spark, base), read_table(spark, base, "menu_dishes"))


def advice_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.advice_outcomes(item_lines(spark, base))


def weekly_restatements(spark: SparkSession, base: str) -> DataFrame:
    return feed_health.weekly_restatements(read_table(spark, base, "till_feed"))


def unsold_dishes(spark: SparkSession, base: str) -> DataFrame:
    return catalog.unsold_dishes(clean_lines(spark, base), read_table(spark, base, "menu_dishes"))


def off_menu_names(spark: SparkSession, base: str) -> DataFrame:
    return catalog.off_menu_names(clean_lines(spark, base), read_table(spark, base, "menu_dishes"))


def price_variation(spark: SparkSession, base: str) -> DataFrame:
    return catalog.price_variation(clean_lines(spark, base), read_table(spark, base, "menu_dishes"))


def dish_lifecycle_sales(spark: SparkSession, base: str) -> DataFrame:
    return catalog.dish_lifecycle_sales(clean_lines(spark, base), read_table(spark, base, "menu_dishes"))


def approx_distinct_items(spark: SparkSession, base: str) -> DataFrame:
    return approx.distinct_items(item_lines(spark, base))


def approx_median_quantity(spark: SparkSession, base: str) -> DataFrame:
    return approx.median_quantity(menu.item_performance(item_lines(spark, base)))


def approx_revenue_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.revenue_quantiles(store_daily_revenue(spark, base))


def approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    return approx.top_items(item_lines(spark, base))


def upsert_sales_lines(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the feed into the sales-line table at ``path`` in two catch-up runs and a no-op rerun.

    A later call with the same ``path`` merges only what arrived since. Without one, a new table is made.
    """
    table = SalesLineTable(path or scratch_path(spark, "sales-lines"))
    feed = read_table(spark, base, "till_feed")
    table.merge(spark, feed, until_day="2025-06-30")
    table.merge(spark, feed)
    table.merge(spark, feed)
    return table.table(spark)


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Train on lines up to 2026-02-22, keep the model, forecast 2026-02-23 to 2026-03-01."""
    lines = clean_lines(spark, base).where(F.col("date") <= F.lit("2026-02-22").cast("date"))
    model_path = scratch_path(spark, "demand-model")
    forecasting.train_weekday_model(lines, "2026-02-22", 4).write.mode("overwrite").parquet(model_path)
    return forecasting.forecast(spark.read.parquet(model_path), "2026-02-23", 7)


def item_weekday_clusters(spark: SparkSession, base: str) -> DataFrame:
    return forecasting.weekday_clusters(item_lines(spark, base), k=4)


def weekend_sales(spark: SparkSession, base: str) -> DataFrame:
    return weekly.weekend_sales(item_lines(spark, base)).select(
        "line_id", "store_id", "date", "item_name", "quantity", "revenue")
