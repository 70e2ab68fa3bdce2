"""The weekly report pipeline: figures, chart tables and one text document per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.text import store_lang
from tavola.operators import menu, render, weekly
from tavola.plans.documents import write_documents
from tavola.session import materialize


def weekly_report(sales: DataFrame, stores: DataFrame, week_end=None) -> DataFrame:
    """Per store: its week end, language, whether the current week has data, and the ten
    figures. ``week_end`` None uses each store's latest sales date.

    The sales are first summed per store, item and day (or ``sales`` already is such a
    rollup, see ``menu.sales_rollup``); the latest date per store and the figures both read
    that aggregate.
    """
    daily = sales if "price_sum" in sales.columns else (
        sales.groupBy("store_id", "item_name", "date")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")))
    tagged = weekly.with_week_end(daily, week_end, ("store_id",))
    tagged = tagged.withColumn("period", weekly.period_of(F.col("date"), F.col("week_end")))
    figures = weekly.metrics_from_tagged(tagged, ["store_id", "week_end"])
    langs = stores.select("store_id", store_lang(F.col("lang")).alias("lang"))
    out = figures.join(langs, "store_id", "left").withColumn("lang", F.coalesce("lang", F.lit("en")))
    return out.select("store_id", "week_end", "lang", F.col("start_date").isNotNull().alias("has_data"),
                      *weekly.METRIC_COLUMNS)


def weekly_report_text(report: DataFrame, brand: str = render.DEFAULT_BRAND) -> DataFrame:
    """Rendered reports of the stores whose current week has data."""
    return render.weekly_documents(report.where(F.col("has_data")), brand)


def chart_tables(sales: DataFrame, report: DataFrame) -> dict[str, DataFrame]:
    """The three chart data tables for each store's own week end (from lines or a rollup)."""
    ends = report.select("store_id", "week_end")
    tagged = sales.join(ends, "store_id", "inner")
    we = F.col("week_end")
    return {
        "daily_revenue": weekly.daily_revenue(tagged, we),
        "weekly_category_revenue": weekly.weekly_category_revenue(tagged, we),
        "weekly_item_revenue": weekly.weekly_item_revenue(tagged, we),
    }


def run(sales: DataFrame, stores: DataFrame, out_dir: str, week_end=None,
        brand: str = render.DEFAULT_BRAND) -> DataFrame:
    """Compute the report, write documents and chart tables below ``out_dir``, return it.

    ``sales`` are sales lines or their materialized ``menu.sales_rollup``. Documents are
    written per store with dynamic partition overwrite, so only the stores in this run are
    replaced.
    """
    sales = sales if "price_sum" in sales.columns else materialize(menu.sales_rollup(sales))
    report = weekly_report(sales, stores, week_end)
    docs = render.weekly_documents(report, brand).select("store_id", F.lit("weekly_report").alias("name"), "text")
    write_documents(docs, f"{out_dir}/documents")
    for name, table in chart_tables(sales, report).items():
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("store_id").parquet(f"{out_dir}/charts/{name}"))
    return report
