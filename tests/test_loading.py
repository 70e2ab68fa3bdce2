"""Loading from folders, the log of losses, the stored sales table and refreshed answers. All sales here are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tavola.plans import sales_mart
from tavola.sources import sales
from tavola.sources.csv_exports import ingest_exports
from tavola.sources.losses import load_losses
from tavola.sources.tables import EXPORTS_SCHEMA, FEED_SCHEMA, WORKBOOKS_SCHEMA, read_table

HEADER = "date,item_name,category,quantity,unit_price\n"


def test_losses_name_files_columns_and_rows(spark):
    at = dt.datetime(2026, 1, 10)
    feed = spark.createDataFrame([(7, 1, at, "bar", "NA", "Tea", "Drinks", "1", "1", "x", "p"),
                                  (8, 1, at, "bar", "2026-01-05", "Tea", "Drinks", "1", "1", "x", "p")], FEED_SCHEMA)
    exports = spark.createDataFrame([("a.csv", 2, at, "item_name,category,quantity\nTea,Drinks,1\n"),
                                     ("b.csv", 2, at, HEADER + "NA,Tea,Drinks,1,1\n 2026-02-30,Tea,Drinks,1,1\n")], EXPORTS_SCHEMA)
    books = spark.createDataFrame([("c.xlsx", 3, at, 3, b"zip")], WORKBOOKS_SCHEMA)
    got = {tuple(r) for r in load_losses(feed, exports, books).collect()}
    assert got == {("feed", "bad_date", "7", "NA", 1), ("csv", "missing_column", "a.csv", "date", 2),
                   ("csv", "missing_column", "a.csv", "unit_price", 2), ("csv", "bad_date", "a.csv#1", None, 2),
                   ("csv", "bad_date", "b.csv#1", None, 2), ("csv", "bad_date", "b.csv#2", " 2026-02-30", 2),
                   ("xlsx", "unreadable_file", "c.xlsx", None, 3)}


def test_numbers_too_large_for_their_type_are_counted(spark):
    row = f"2026-01-05,Tea,Drinks,{'9' * 20},{'9' * 16}\n"
    exports = spark.createDataFrame([("a.csv", 2, dt.datetime(2026, 1, 10), HEADER + row)], EXPORTS_SCHEMA)
    counts = sales.quality_counts(spark.createDataFrame([], FEED_SCHEMA), exports, spark.createDataFrame([], WORKBOOKS_SCHEMA)).first()
    assert (counts.bad_quantity, counts.bad_price) == (1, 1)


def test_sales_by_dish_add_up_to_all_sales(spark, odd, tmp_path):
    lines = sales.load_sales(spark, odd)
    mart = sales_mart.build(lines, read_table(spark, odd, "menu_dishes"), f"{tmp_path}/mart")
    sums = [F.sum("quantity"), F.sum("revenue")]
    assert mart.agg(F.sum("lines"), *sums).first() == lines.agg(F.count("*"), *sums).first()
    assert mart.count() == mart.select("store_id", "date", "dish_id").distinct().count()
    assert mart.where("dish_id is not null").count() > 0 and mart.where("dish_id is null").count() > 0


def test_large_price_is_exact(spark):
    exports = spark.createDataFrame([("a.csv", 2, dt.datetime(2026, 1, 10), HEADER + "2026-01-05,Tea,Drinks,3,99999999999999.9999\n")], EXPORTS_SCHEMA)
    assert ingest_exports(exports).first().revenue == Decimal("299999999999999.9997")
