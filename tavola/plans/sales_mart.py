"""The chain's reporting table: daily sales per store and menu dish, stored by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.catalog import with_dish
from tavola.session import materialize

COLUMNS = ("store_id bigint, dish_id bigint, category string, lines bigint, quantity bigint, "
           "revenue decimal(38,4), date date")


def build(sales: DataFrame, dishes: DataFrame, path: str) -> DataFrame:
    """Write the table for the dates in ``sales`` below ``path`` and return all of it.

    Differently typed names count for the dish they mean; what means no dish is summed under
    a null ``dish_id``. Other dates in the table stay.
    """
    daily = materialize(sales.groupBy("store_id", "date", "item_name").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    mart = (with_dish(daily, dishes).groupBy("store_id", "date", "dish_id", F.col("dish_category").alias("category"))
            .agg(*[F.sum(c).alias(c) for c in ("lines", "quantity", "revenue")]))
    (mart.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
    stored = sales.sparkSession.read.schema(COLUMNS).parquet(path)
    return stored.select("store_id", "date", "dish_id", "category", "lines", "quantity", "revenue")
