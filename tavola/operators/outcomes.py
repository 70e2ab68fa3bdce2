"""What came of decisions: advice on the menu, changed prices, stores opened and closed.

All start from sales summed per store, item and day. Periods before and after an event are sums
over those rows, and windows hold the days of one dish at one store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.parsing import month_start
from tavola.operators import menu
from tavola.operators.catalog import with_dish
from tavola.operators.common import as_date, ratio_pct
from tavola.session import materialize

DAYS = 28


def _growth(now: str, before: str) -> Column:
    return F.when(F.col(before) > 0, ratio_pct(F.col(now) - F.col(before), F.col(before)))


def advice_outcomes(lines: DataFrame, first_end="2024-03-31", last_end="2026-02-01") -> DataFrame:
    """Per store, Sunday and advised action: the dishes' sales in the 28 days up to then and in the 28 days after.

    Advice is what :func:`tavola.operators.menu.menu_recommendations` gives for the days up to that
    Sunday. A dish counts once in each action advised for it, and dishes without advice are action ``none``.
    ``unsold`` counts those without a single line afterwards.
    """
    daily = materialize(menu.daily_rollup(lines))
    after_last = F.date_add(as_date(last_end), DAYS)
    # A day is in several windows. With a dish's days in one place, the windows are summed up there, not shuffled.
    windows = menu.rolling_windows(daily.repartition("store_id", "item_name"), first_end, after_last, DAYS)
    sums = materialize(windows.groupBy("store_id", "window_end", "item_name").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")))
    advised = (menu.menu_recommendations(windows.where(F.col("window_end") <= as_date(last_end)), by=("store_id", "window_end"))
               .groupBy("store_id", "window_end", "item_name").agg(F.collect_set("action").alias("actions")))
    key = ["store_id", "window_end", "item_name"]
    later = sums.select("store_id", F.date_sub("window_end", DAYS).alias("window_end"), "item_name",
                        F.col("revenue").alias("later_revenue"), F.col("quantity").alias("later_quantity"))
    cases = (sums.where(F.col("window_end") <= as_date(last_end)).join(advised, key, "left").join(later, key, "left")
             .withColumn("action", F.explode(F.coalesce("actions", F.array(F.lit("none"))))))
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind)
    return cases.groupBy("store_id", "window_end", "action").agg(
        F.count("*").alias("items"), total("revenue", "decimal(38,4)").alias("revenue_before"), total("later_revenue", "decimal(38,4)").alias("revenue_after"),
        total("quantity", "bigint").alias("quantity_before"), total("later_quantity", "bigint").alias("quantity_after"),
        F.count_if(F.col("later_quantity").isNull()).alias("unsold")).withColumn("change_pct", _growth("revenue_after", "revenue_before"))


def price_change_effects(sales: DataFrame, dishes: DataFrame, first="2024-04-01", last="2026-02-02") -> DataFrame:
    """Units and revenue of a dish at a store in the 28 days before and after its price changed.

    A day's price is the one that most units were sold at, the higher of two equals; refunds and
    free dishes set none. A change is a day with a price from which on all prices of 28 days are
    equal, after 28 days in which all were equal to another one.
    """
    priced = (F.col("unit_price") > 0) & (F.col("quantity") > 0)
    by_price = materialize(sales.where("item_name is not null").groupBy("store_id", "item_name", "date", "unit_price").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"), F.sum(F.when(priced, F.col("quantity"))).alias("sold")))
    day = ["store_id", "dish_id", "date"]
    daily = (with_dish(by_price, dishes).where("dish_id is not null").groupBy(*day, "unit_price")
             .agg(*[F.sum(c).alias(c) for c in ("units", "revenue", "sold")])
             .groupBy(*day).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                                F.max(F.when(F.col("sold") > 0, F.struct("sold", "unit_price")))["unit_price"].alias("price")))
    days = Window.partitionBy("store_id", "dish_id").orderBy(F.unix_date("date"))
    before, after = days.rangeBetween(-DAYS, -1), days.rangeBetween(0, DAYS - 1)
    seen = daily.select(
        "store_id", "dish_id", F.col("date").alias("change_date"), "price", F.min("price").over(before).alias("old_price"), F.max("price").over(before).alias("old_top"),
        F.min("price").over(after).alias("new_price"), F.max("price").over(after).alias("new_top"),
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast(kind).alias(f"{c}_{name}") for name, w in (("before", before), ("after", after))
          for c, kind in (("units", "bigint"), ("revenue", "decimal(38,4)"))])
    changes = seen.where(F.col("change_date").between(as_date(first), as_date(last)) & F.col("price").isNotNull()).where(
        "old_price = old_top and new_price = new_top and old_price <> new_price")
    ratio = lambda new, old: (F.col(new) - F.col(old)).cast("double") / F.col(old).cast("double")
    elasticity = F.when(F.col("units_before") > 0, ratio("units_after", "units_before") / ratio("new_price", "old_price"))
    return changes.select("store_id", "dish_id", "change_date", "old_price", "new_price", "units_before", "units_after",
                          "revenue_before", "revenue_after", elasticity.alias("elasticity"))


def like_for_like_growth(sales: DataFrame, stores: DataFrame, first="2025-04-01", last="2026-02-01") -> DataFrame:
    """Revenue per month against the same month a year earlier, of stores that were open and sold in both.

    One row per country (``level`` country) and one for the chain. A store is open in both months if
    it opened by the first day of the earlier one and did not close before the last day of the later one.
    """
    monthly = materialize(sales.groupBy("store_id", month_start("date").alias("month")).agg(F.sum("revenue").alias("revenue")))
    earlier = monthly.select("store_id", F.add_months("month", 12).alias("month"), F.col("revenue").alias("last_year_revenue"))
    same = (monthly.where(F.col("month").between(as_date(first), as_date(last))).join(earlier, ["store_id", "month"])
            .join(stores.select("store_id", "country", "opened_on", "closed_on"), "store_id")
            .where((F.col("opened_on") <= F.add_months("month", -12)) & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.last_day("month")))))
    level = F.explode(F.array(F.struct(F.lit("country").alias("level"), "country"), F.struct(F.lit("chain").alias("level"), F.lit(None).cast("string").alias("country"))))
    out = (same.select("month", "revenue", "last_year_revenue", level.alias("of")).groupBy("of.level", "of.country", "month")
           .agg(F.count("*").alias("stores"), *[F.sum(c).cast("decimal(38,4)").alias(c) for c in ("revenue", "last_year_revenue")]))
    return out.withColumn("growth_pct", _growth("revenue", "last_year_revenue"))
