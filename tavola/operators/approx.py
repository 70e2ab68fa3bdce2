"""Approximate summaries that stay cheap on a whole chain: sketches instead of exact sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.parsing import month_start

ACCURACY = 10_000


def distinct_items(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct item names per store and month (HyperLogLog++, mergeable map-side)."""
    return (lines.where(F.col("item_name").isNotNull())
            .groupBy("store_id", month_start("date").alias("month"))
            .agg(F.approx_count_distinct("item_name", rsd).cast("bigint").alias("items")))


def median_quantity(performance: DataFrame) -> DataFrame:
    """Exact item count and an approximate median of item quantities per store."""
    return (performance.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("total_quantity", 0.5, ACCURACY).cast("bigint").alias("median_qty")))


def revenue_quantiles(series: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile of each store's daily revenue (zero days included)."""
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.1, 0.5, 0.9], ACCURACY)
    out = series.groupBy("store_id").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return out.select("store_id", "days", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def top_items(lines: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Items holding at least ``min_share`` percent of all units sold.

    One aggregation over the lines (combined map-side) gives per-item units; the grand total
    is a scalar subquery over those per-item rows, so no single-partition window is needed.
    """
    units = (lines.where(F.col("item_name").isNotNull() & (F.col("quantity") > 0))
             .groupBy("item_name").agg(F.sum("quantity").alias("units")))
    total = units.select(F.sum("units")).scalar()
    share = F.col("units").cast("double") / total.cast("double") * F.lit(100.0)
    return units.select("item_name", share.alias("est_share")).where(F.col("est_share") >= min_share)
