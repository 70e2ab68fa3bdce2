"""Orders, counted from the receipts that till lines belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.parsing import week_monday
from tavola.operators.catalog import with_dish
from tavola.operators.order_statistics import values_at
from tavola.session import materialize


def weekly_order_metrics(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per store and week (Monday to Sunday): revenue, orders and average order value.

    An order is a receipt with a line in the week; lines without a receipt count only in
    ``total_revenue`` and ``lines_without_receipt``. Lines are summed per receipt first, so no
    later step handles more than one row per order.
    """
    known = receipts.select("line_id", "receipt_id")
    per_order = (lines.join(known, "line_id", "left")
                 .groupBy("store_id", F.date_add(week_monday("date"), 6).alias("week_end"), "receipt_id")
                 .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("lines")))
    has_receipt = F.col("receipt_id").isNotNull()
    sums = per_order.groupBy("store_id", "week_end").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("total_revenue"), F.count("receipt_id").alias("orders"),
        F.coalesce(F.sum(F.when(has_receipt, F.col("revenue"))), F.lit(0)).cast("decimal(38,4)").alias("order_revenue"),
        F.coalesce(F.sum(F.when(~has_receipt, F.col("lines"))), F.lit(0)).alias("lines_without_receipt"))
    average = F.when(F.col("orders") > 0, F.col("order_revenue").cast("double") / F.col("orders"))
    return sums.select("store_id", "week_end", "total_revenue", "orders", "order_revenue", average.alias("avg_order_value"), "lines_without_receipt")


def order_value_spread(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Quartiles of what an order is worth, per store (``level`` store) and over all orders (``level`` chain).

    An order is what one receipt holds at one store, on whatever days. Each quartile is the
    value of a real order, the one at place ceil(q x orders) from the lowest.
    """
    known = receipts.where("receipt_id is not null").select("line_id", "receipt_id")
    values = lines.join(known, "line_id").groupBy("store_id", "receipt_id").agg(F.sum("revenue").cast("decimal(38,4)").alias("value"))
    levels = F.array(F.struct(F.lit("store").alias("level"), "store_id"), F.struct(F.lit("chain").alias("level"), F.lit(None).cast("bigint").alias("store_id")))
    quarter = lambda q: F.ceil(F.col("rows") * q / 4)
    spread = values_at(values.select("value", F.explode(levels).alias("at")).select("at.*", "value"), "value",
                       {"lower_quartile": quarter(1), "median": quarter(2), "upper_quartile": quarter(3)}, ("level", "store_id"))
    return spread.select("level", "store_id", F.col("rows").alias("orders"), "lower_quartile", "median", "upper_quartile")


def dish_pairings(lines: DataFrame, receipts: DataFrame, dishes: DataFrame) -> DataFrame:
    """How often two menu dishes are ordered together: ``dish_a, dish_b, together, receipts_a, receipts_b, lift``.

    Refunds, lines without a receipt and names that mean no dish do not count. A lift above 1
    says that guests order both more often than chance would have it. Lines become distinct
    dishes per receipt first, so a receipt yields at most one row per pair of the menu.
    """
    known = receipts.where("receipt_id is not null").select("line_id", "receipt_id")
    ordered = materialize(lines.where("quantity > 0 and item_name is not null").join(known, "line_id")
                          .select("receipt_id", "item_name").distinct())
    baskets = materialize(with_dish(ordered, dishes).where("dish_id is not null")
                          .groupBy("receipt_id").agg(F.array_sort(F.collect_set("dish_id")).alias("dishes")))
    pairs = F.expr("flatten(transform(dishes, (a, i) -> transform(slice(dishes, i + 2, size(dishes)), "
                   "b -> struct(a as dish_a, b as dish_b))))")
    together = (baskets.select(F.explode(pairs).alias("pair")).groupBy("pair.dish_a", "pair.dish_b")
                .agg(F.count("*").alias("together")))
    single = materialize(baskets.select(F.explode("dishes").alias("dish")).groupBy("dish").agg(F.count("*").alias("receipts")))
    for side in ("a", "b"):
        together = together.join(single.select(F.col("dish").alias(f"dish_{side}"), F.col("receipts").alias(f"receipts_{side}")),
                                 f"dish_{side}")
    lift = F.col("together").cast("double") * baskets.count() / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return together.select("dish_a", "dish_b", "together", "receipts_a", "receipts_b", lift.alias("lift"))
