"""What loading the sales lost, so that stores can send it again."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.parsing import parse_sales_date
from tavola.session import materialize
from tavola.sources import csv_exports, till_feed, workbooks

LOG = logging.getLogger(__name__)


def _losses(rows: DataFrame, channel: str, kind: str, ref: Column, detail: Column) -> DataFrame:
    return rows.select(F.lit(channel).alias("channel"), F.lit(kind).alias("kind"), ref.alias("ref"),
                       detail.cast("string").alias("detail"), "store_id")


def _missing_columns(checks: DataFrame, channel: str) -> DataFrame:
    named = checks.where("missing_columns <> ''").select("path", "store_id", F.explode(F.split("missing_columns", ",")).alias("name"))
    return _losses(named, channel, "missing_column", F.col("path"), F.col("name"))


def load_losses(feed: DataFrame, exports: DataFrame, books: DataFrame) -> DataFrame:
    """One row per loss: ``channel, kind, ref, detail, store_id``.

    ``unreadable_file`` is a workbook that cannot be opened, ``missing_column`` a required
    column that a file's header lacks, and ``bad_date`` a row dropped for its date, with the
    date as it was delivered. Superseded deliveries and resent files are not looked at. The
    number of losses of each kind is logged as a warning.
    """
    sent = csv_exports.without_resends(exports)
    row = F.concat_ws("#", "path", "row_no")
    latest = till_feed.latest_deliveries(feed, fields=["store_id", "date"])
    undated = parse_sales_date("date").isNull()
    delivered = workbooks.books_and_rows(books).withColumn("delivered", F.col("date"))
    sheets = materialize(workbooks.with_cleaning(delivered).where("date is null")
                         .select("path", "store_id", "row_no", "delivered", "missing_columns"))
    found = materialize(
        _losses(latest.where(undated), "feed", "bad_date", F.col("line_id").cast("string"), F.col("date"))
        .unionByName(_losses(csv_exports.split_export_rows(sent).where(undated), "csv", "bad_date", row, F.col("date")))
        .unionByName(_losses(sheets.where("row_no > 0"), "xlsx", "bad_date", row, F.col("delivered")))
        .unionByName(_missing_columns(csv_exports.inspect_exports(sent), "csv"))
        .unionByName(_missing_columns(sheets, "xlsx"))
        .unionByName(_losses(sheets.where(workbooks.is_unreadable()), "xlsx", "unreadable_file", F.col("path"), F.lit(None))))
    for kind in found.groupBy("kind").count().collect():
        LOG.warning("lost while loading: %d x %s", kind["count"], kind.kind)
    return found
