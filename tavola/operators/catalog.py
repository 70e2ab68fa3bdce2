"""Sales checked against the menu: unsold dishes, off-menu names, prices, dish lifecycles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tavola.functions.tasks import ship_by_value
from tavola.operators.common import as_date


def unsold_dishes(lines: DataFrame, dishes: DataFrame, start="2026-02-02", end="2026-03-01") -> DataFrame:
    """Per store with sales in the window: menu dishes on offer that it did not sell there.

    The names on offer are one menu-sized array (a scalar subquery, computed once); each
    store's sold names are a set bounded by its menu. Only their difference is exploded and
    joined with the menu for the dishes' ids, so no join pairs stores with dishes.
    """
    s, e = as_date(start), as_date(end)
    offered = dishes.where((F.col("introduced_on") <= e) & (F.col("retired_on").isNull() | (F.col("retired_on") >= s)))
    names = offered.select(F.collect_set("item_name")).scalar()
    window = lines.where(F.col("date").between(s, e))
    sold = window.groupBy("store_id").agg(F.collect_set("item_name").alias("sold"))
    unsold = (sold.select("store_id", F.explode(F.array_except(names, "sold")).alias("item_name"))
              .join(offered.select("dish_id", "item_name"), "item_name"))
    last = lines.where(F.col("item_name").isNotNull()).groupBy("store_id", "item_name").agg(F.max("date").alias("last_sold"))
    return unsold.join(last, ["store_id", "item_name"], "left").select("store_id", "dish_id", "item_name", "last_sold")


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Normal form of a dish name: NFC, trimmed, inner white space runs collapsed, lower case."""
    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower())


def with_dish(rows: DataFrame, dishes: DataFrame) -> DataFrame:
    """``rows`` with the ``dish_id`` and ``dish_category`` that their ``item_name`` means, if any.

    A name means the dish with the same normal form, the smallest id if there are several.
    The normal form is computed on distinct names only; ``rows`` are read twice, so pass an
    aggregate that is materialized.
    """
    menu = (dishes.select(name_key(F.col("item_name")).alias("key"), "dish_id", "category")
            .groupBy("key").agg(F.min(F.struct("dish_id", "category")).alias("dish")))
    names = (rows.select("item_name").distinct().withColumn("key", name_key(F.col("item_name"))).join(menu, "key")
             .select("item_name", "dish.dish_id", F.col("dish.category").alias("dish_category")))
    return rows.join(names, "item_name", "left")


def off_menu_names(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Sold names that are not exact menu names, with the dish each most likely means.

    The normal form is computed only on distinct names (after aggregation), so the Python
    step sees the name vocabulary, not the sales.
    """
    per_name = (lines.where(F.col("item_name").isNotNull()).groupBy("item_name")
                .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("store_id").cast("bigint").alias("stores"),
                     F.sum("revenue").alias("revenue")))
    off = per_name.join(dishes.select("item_name"), "item_name", "left_anti")
    canon = (dishes.select(name_key(F.col("item_name")).alias("key"), "dish_id", "item_name")
             .groupBy("key").agg(F.min(F.struct("dish_id", "item_name")).alias("c")))
    out = off.withColumn("key", name_key(F.col("item_name"))).join(canon, "key", "left")
    return out.select("item_name", "lines", "stores", "revenue", F.col("c.dish_id").alias("canonical_dish_id"),
                      F.col("c.item_name").alias("canonical_name"))


def price_variation(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Per store and menu dish: distinct prices charged, range, list price, off-list lines,
    and the price on the latest sales date (ties to the higher price).

    Lines are first counted per store, name, price and day (combined map-side), so a dish
    that dominates the sales reaches the join with the menu as a few rows per price and day.
    """
    priced = (lines.where(F.col("unit_price") > 0)
              .groupBy("store_id", "item_name", "unit_price", "date").agg(F.count(F.lit(1)).alias("n"))
              .join(dishes.select("dish_id", "item_name", "list_price"), "item_name", "inner"))
    off_list = F.col("list_price").isNotNull() & (F.col("unit_price") != F.col("list_price"))
    return (priced.groupBy("store_id", "dish_id")
            .agg(F.count_distinct("unit_price").cast("bigint").alias("distinct_prices"),
                 F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
                 F.first("list_price").alias("list_price"),
                 F.coalesce(F.sum(F.when(off_list, F.col("n"))), F.lit(0)).cast("bigint").alias("off_list_lines"),
                 F.max(F.struct("date", "unit_price"))["unit_price"].alias("last_price")))


def dish_lifecycle_sales(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Sales of menu dishes dated before their introduction or after their retirement.

    Lines are summed per store, name and day before the join with the menu.
    """
    daily = (lines.groupBy("store_id", "item_name", "date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")))
    joined = daily.join(dishes.select("dish_id", "item_name", "introduced_on", "retired_on"), "item_name", "inner")
    kind = (F.when(F.col("date") < F.col("introduced_on"), F.lit("before_intro"))
            .when(F.col("retired_on").isNotNull() & (F.col("date") > F.col("retired_on")), F.lit("after_retire")))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .groupBy("store_id", "dish_id", "kind")
            .agg(F.sum("n").cast("bigint").alias("lines"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"), F.sum("q").cast("bigint").alias("quantity")))


ship_by_value(__name__)
