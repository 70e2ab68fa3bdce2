"""Column expressions on arrays of words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shared_start(ours: str, theirs: str) -> Column:
    """How many leading words two array columns share."""
    shorter = f"least(size({ours}), size({theirs}))"
    return F.expr(f"coalesce(nullif(array_position(transform(slice({ours}, 1, {shorter}), (w, i) -> w = {theirs}[i]), false), 0) - 1, "
                  f"{shorter})").cast("int")
