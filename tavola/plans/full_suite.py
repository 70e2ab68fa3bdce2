"""Run everything for every store from one load: weekly reports, menu analyses and posts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tavola.operators import menu
from tavola.plans import menu_analysis, social, weekly_report
from tavola.session import materialize
from tavola.sources.sales import load_sales
from tavola.sources.tables import read_table


def run(spark: SparkSession, base: str, out_dir: str, week_end=None, brand: str = "Kitchen") -> None:
    """Load the three channels once, then write all documents and tables below ``out_dir``.

    All of them are made from one checkpointed rollup of the sales lines.
    """
    stores = read_table(spark, base, "stores")
    rollup = materialize(menu.sales_rollup(load_sales(spark, base)))
    weekly_report.run(rollup, stores, out_dir, week_end, brand)
    menu_analysis.run(rollup, stores, out_dir, brand)
    social.run(rollup, stores, read_table(spark, base, "dish_notes"), read_table(spark, base, "post_templates"),
               read_table(spark, base, "model_replies"), out_dir, brand)
