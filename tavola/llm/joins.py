"""Joins that stay balanced when one key holds a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def dealt_anew(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in new partitions, by no key.

    A join with an aggregate would take over the aggregate's partitions, and the other side's
    rows of one frequent key would all meet in one task. After this, the join shuffles both
    sides itself, and Spark splits such a key.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def broadcast_if_few(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most`` rows, else as it is.

    The rows are counted, so ``df`` should be materialized, and they should be narrow. It
    spares the other side of a join, often whole texts, a shuffle.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
