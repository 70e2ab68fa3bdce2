"""The chain's sales as a stored table that later deliveries keep current.

The table is partitioned by store and sales month: a store's single day is a few hundred rows, too
few for a file of its own. Rows lie in date order within a file, so a reader of a few days
skips the rest of their month. Lines whose date was not usable are no sales, but they stay in the table,
in month ``undated``. So the write that drops them also keeps what a report of dropped lines
needs, and a later delivery with a good date can replace them.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tavola.sources.sales import SALES_COLUMNS

LOG = logging.getLogger(__name__)
UNDATED = "undated"
STORED = ("channel string, ref string, date date, item_name string, category string, quantity bigint, "
          "unit_price decimal(18,4), revenue decimal(38,4), store_id bigint, month string")


def month_of(date: str = "date") -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def _overwrite(lines: DataFrame, path: str) -> None:
    """Write ``lines`` (with ``month``), replacing just the stores' months that they belong to.

    Spark plans the files from the measured size of each partition: it splits a large one over several
    tasks and writes small ones together.
    """
    seen, dated = Observation("stored lines"), F.col("date").isNotNull()
    counts = [F.count_if((F.col("channel") == c) & use).alias(f"{c}_{name}") for c in ("feed", "csv", "xlsx")
              for name, use in (("kept", dated), ("dropped", ~dated))]
    (lines.hint("rebalance", "store_id", "month").sortWithinPartitions("store_id", "month", "date").observe(seen, *counts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("store_id", "month").parquet(path))
    found = seen.get
    LOG.warning("stored sales: %s", ", ".join(f"{c} {found[f'{c}_kept']} lines, {found[f'{c}_dropped']} dropped for their date"
                                              for c in ("feed", "csv", "xlsx")))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def store_sales(lines: DataFrame, path: str) -> DataFrame:
    """Write delivered lines (see :func:`tavola.sources.sales.delivered_lines`) and return the table's sales.

    How many lines were kept and dropped for their date is logged, counted by the write itself.
    """
    _overwrite(lines.withColumn("month", month_of()), path)
    return read_sales(lines.sparkSession, path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The stored sales lines. A filter on ``date`` alone reads all months; add one on ``month`` to skip them."""
    return _stored(spark, path).where("date is not null").select(*SALES_COLUMNS, "month")


def dropped_lines(spark: SparkSession, path: str) -> DataFrame:
    """``channel, store_id, dropped``: how many lines have no usable date. Reads only those lines."""
    undated = _stored(spark, path).where((F.col("month") == UNDATED) & F.col("channel").isNotNull())
    return undated.groupBy("channel", "store_id").agg(F.count("*").alias("dropped"))


def lines_replaced(fresh: DataFrame, path: str) -> DataFrame:
    """``store_id, month, date`` of the stored lines that ``fresh`` delivers anew."""
    return _stored(fresh.sparkSession, path).join(fresh.select("channel", "ref"), ["channel", "ref"], "left_semi").select("store_id", "month", "date")


def merge_lines(fresh: DataFrame, touched: DataFrame, path: str) -> None:
    """Put ``fresh`` lines in the place of stored ones with the same channel and ref.

    ``touched`` names the ``store_id, month`` of both. Only those partitions are read whole and rewritten. One that
    loses its last line gets a row without values, which no reader returns, since Spark
    replaces a partition only if it has rows for it.
    """
    spark, part = fresh.sparkSession, touched.select(F.col("store_id").alias("of"), F.col("month").alias("at")).distinct()
    here = (F.col("month") == F.col("at")) & F.col("store_id").eqNullSafe(F.col("of"))
    kept = (_stored(spark, path).where("channel is not null").join(part, here, "left_semi")
            .join(fresh.select("channel", "ref"), ["channel", "ref"], "left_anti"))
    lines = kept.unionByName(fresh.withColumn("month", month_of()))
    blank = part.select(F.col("of").alias("store_id"), F.col("at").alias("month"))
    _overwrite(lines.unionByName(blank, allowMissingColumns=True), path)
