"""The chain's one sales table, built from all three delivery channels.

* ``feed``: the till feed's clean lines (``ref`` = line id);
* ``csv``: rows of weekly export files, later identical copies of a file skipped
  (``ref`` = ``path#row_no``);
* ``xlsx``: rows of the first sheet of monthly workbooks (``ref`` = ``path#row_no``).

Every kept source row stays a row: lines sharing store, day and item are summed by the
reports, not here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.sources import csv_exports, till_feed, workbooks
from tavola.sources.tables import read_table

SALES_COLUMNS = ["channel", "ref", "store_id", "date", "item_name", "category", "quantity",
                 "unit_price", "revenue"]


def _file_ref() -> F.Column:
    return F.concat(F.col("path"), F.lit("#"), F.col("row_no").cast("string"))


def delivered_lines(feed: DataFrame, exports: DataFrame, books: DataFrame) -> DataFrame:
    """Union by name of the three channels' typed rows. Rows without a usable date have a null ``date``."""
    from_feed = (till_feed.parse_lines(till_feed.latest_deliveries(feed))
                 .withColumn("channel", F.lit("feed")).withColumn("ref", F.col("line_id").cast("string")))
    from_csv = (csv_exports.with_cleaning(csv_exports.split_export_rows(exports))
                .withColumn("channel", F.lit("csv")).withColumn("ref", _file_ref()))
    from_xlsx = (workbooks.with_cleaning(workbooks.sheet_rows(books))
                 .withColumn("channel", F.lit("xlsx")).withColumn("ref", _file_ref()))
    return (from_feed.select(*SALES_COLUMNS)
            .unionByName(from_csv.select(*SALES_COLUMNS))
            .unionByName(from_xlsx.select(*SALES_COLUMNS)))


def sales_lines(feed: DataFrame, exports: DataFrame, books: DataFrame) -> DataFrame:
    """The sales lines of all channels; resent CSV files and rows without a usable date are left out."""
    return delivered_lines(feed, csv_exports.without_resends(exports), books).where(F.col("date").isNotNull())


def read_inputs(spark: SparkSession, base: str):
    """The three channel tables; a missing one is an empty table of its schema."""
    return (read_table(spark, base, "till_feed", missing_ok=True),
            read_table(spark, base, "export_files", missing_ok=True),
            read_table(spark, base, "workbook_files", missing_ok=True))


def load_sales(spark: SparkSession, base: str) -> DataFrame:
    return sales_lines(*read_inputs(spark, base))


def quality_counts(feed: DataFrame, exports: DataFrame, books: DataFrame) -> DataFrame:
    """Per store and channel, what cleaning dropped or coerced.

    Counts are taken after choosing the latest delivery per feed line and skipping resent
    CSV files, as :func:`sales_lines` does. ``bad_quantity`` / ``bad_price`` count kept rows
    whose value was not a usable number (a genuine 0 price is not counted).
    """
    flags = ["store_id", "date", "item_name", "quantity", "bad_quantity", "bad_price"]
    unreadable = workbooks.is_unreadable().alias("unreadable")
    f = till_feed.parse_lines(till_feed.latest_deliveries(feed)).select(*flags).withColumn("channel", F.lit("feed"))
    c = (csv_exports.with_cleaning(csv_exports.split_export_rows(csv_exports.without_resends(exports)))
         .select(*flags).withColumn("channel", F.lit("csv")))
    x = (workbooks.with_cleaning(workbooks.books_and_rows(books).where((F.col("row_no") > 0) | workbooks.is_unreadable()))
         .select(*flags, unreadable).withColumn("channel", F.lit("xlsx")))
    rows = f.unionByName(c).withColumn("unreadable", F.lit(False)).unionByName(x)
    kept, is_row = F.col("date").isNotNull(), ~F.col("unreadable")
    return (rows.groupBy("store_id", "channel")
            .agg(F.count_if(is_row).alias("rows"),
                 F.count_if(is_row & ~kept).alias("bad_date"),
                 F.count_if(kept & F.col("bad_quantity")).alias("bad_quantity"),
                 F.count_if(kept & F.col("bad_price")).alias("bad_price"),
                 F.count_if(kept & F.col("item_name").isNull()).alias("null_item"),
                 F.count_if(kept & (F.col("quantity") < 0)).alias("negative_qty"),
                 F.count_if("unreadable").alias("unreadable_files")))
