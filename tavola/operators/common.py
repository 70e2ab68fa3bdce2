"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def zero_revenue() -> Column:
    return F.lit(0).cast("decimal(38,4)")


def as_date(value) -> Column:
    """A date literal from ``'YYYY-MM-DD'``, a ``datetime.date`` or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def ratio_pct(num, den) -> Column:
    """``num ÷ den × 100`` in double arithmetic (caller guards the denominator)."""
    return num.cast("double") / den.cast("double") * F.lit(100.0)


def share_1dp(num, den) -> Column:
    """A percentage share rounded half-to-even to one decimal on the exact double value;
    0.0 when the total is not positive."""
    return F.when(den > 0, F.rint(ratio_pct(num, den) * F.lit(10.0)) / F.lit(10.0)).otherwise(F.lit(0.0))


def by_window(by: Sequence[str]):
    """A window over each ``by`` group (the whole input when ``by`` is empty)."""
    return Window.partitionBy(*by) if by else Window.partitionBy()


def argmin_struct(cond: Column, *order: Column, name: str = "item_name") -> Column:
    """The ``name`` of the row with the smallest ``order`` among rows where ``cond`` holds.

    ``min`` over a struct ignores null inputs, so rows failing ``cond`` do not compete; ties on
    ``order`` go to the smallest name because the name is the struct's last field.
    """
    return F.min(F.when(cond, F.struct(*order, F.col(name).alias("n"))))["n"]


def broadcast_if_few(keys: DataFrame, most: int = 100_000) -> DataFrame:
    """``keys`` (narrow, materialized rows) marked for broadcasting if they are at most ``most``."""
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys
