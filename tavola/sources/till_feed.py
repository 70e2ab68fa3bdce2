"""The raw till feed: choose the latest delivery of each line, parse and clean it.

A till line may be delivered several times (resends, corrections, exact copies). The clean
sales line is the delivery with the latest ``arrived_at``; choosing it is one aggregate keyed
by ``line_id`` that combines map-side. ``line_id`` is high-cardinality and evenly spread, so
the shuffle is not skewed even when one store or one item dominates the feed, and copies of
one delivery collapse before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.parsing import (
    coerce_price, coerce_quantity, line_revenue, parse_sales_date, usable_price, usable_quantity, utc_instant,
)

# Raw fields a clean line is made from; the feed's source and receipt reference are not read.
RAW_FIELDS = ["store_id", "till", "date", "item_name", "category", "quantity", "unit_price"]

# The fields item and store reports need (no till, no category).
SALES_FIELDS = ["store_id", "date", "item_name", "quantity", "unit_price"]

CLEAN_COLUMNS = ["line_id", "store_id", "date", "till", "item_name", "category", "quantity",
                 "unit_price", "revenue"]


def latest_deliveries(feed: DataFrame, as_of=None, count_deliveries: bool = False,
                      fields=RAW_FIELDS) -> DataFrame:
    """One raw row per ``line_id``: its delivery with the latest ``arrived_at``.

    ``as_of`` (``'YYYY-MM-DD HH:MM:SS'`` in UTC, or a timestamp column) limits the feed to
    deliveries that had arrived by then, which reproduces the feed as it was known at that
    instant. Rows equal in ``(line_id, arrived_at)`` are copies, so ties need no further
    order.

    The choice is a ``max_by`` aggregate. Its partial aggregation collapses every map task's
    deliveries of a line to one row before the shuffle, so even a line whose copies were a
    third of the feed reaches its reducer as one row per map task. (A ``row_number`` window
    would be somewhat cheaper on evenly spread data but would sort all copies of a hot line
    in one task.) Only ``fields`` are carried: Spark cannot prune unused fields out of the
    aggregated struct, so the scan reads exactly these columns.
    """
    if as_of is not None:
        bound = as_of if isinstance(as_of, Column) else utc_instant(str(as_of))
        feed = feed.where(F.col("arrived_at") <= bound)
    aggs = [F.max_by(F.struct("arrived_at", *fields), "arrived_at").alias("d")]
    if count_deliveries:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    return (feed.groupBy("line_id").agg(*aggs)
            .select("line_id", "d.*", *(["deliveries"] if count_deliveries else [])))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Typed columns from raw text, keeping flags that say what cleaning had to do.

    Adds ``bad_quantity`` / ``bad_price`` (the value was not a usable number and became 0)
    next to the parsed ``date`` (null when unusable), ``quantity``, ``unit_price``, ``revenue``.
    """
    return (raw
            .withColumn("bad_quantity", usable_quantity("quantity").isNull())
            .withColumn("bad_price", usable_price("unit_price").isNull())
            .withColumn("date", parse_sales_date("date"))
            .withColumn("quantity", coerce_quantity("quantity"))
            .withColumn("unit_price", coerce_price("unit_price"))
            .withColumn("revenue", line_revenue("quantity", "unit_price")))


def clean_feed(feed: DataFrame, as_of=None, keep=(), fields=RAW_FIELDS) -> DataFrame:
    """Clean sales lines from the raw feed: latest delivery per line, parsed, bad dates dropped.

    ``keep`` names extra columns to carry (``arrived_at``, ``deliveries``); ``fields`` may
    leave out ``till`` or ``category`` for reports that do not use them, so they are not read.
    """
    latest = latest_deliveries(feed, as_of=as_of, count_deliveries="deliveries" in keep, fields=fields)
    columns = [c for c in CLEAN_COLUMNS if c in ("line_id", "revenue") or c in fields]
    return (parse_lines(latest)
            .where(F.col("date").isNotNull())
            .select(*columns, *keep))


def clean_deliveries(feed: DataFrame) -> DataFrame:
    """Every distinct delivery cleaned on its own (no latest-delivery choice).

    Copies equal in ``(line_id, arrived_at)`` appear once; bad dates are kept with a null
    ``date`` so callers can quarantine them.
    """
    return parse_lines(feed.dropDuplicates(["line_id", "arrived_at"]))


def write_clean_lines(lines: DataFrame, path: str, files_per_day: int = 4) -> None:
    """Write clean lines as a table partitioned by sales date.

    Rows are spread over ``files_per_day`` hash buckets of ``line_id`` within each day, so a
    busy day is written by several tasks and no single task holds a whole day. With dynamic
    partition overwrite only the days present in ``lines`` are replaced.
    """
    bucket = F.pmod(F.xxhash64("line_id"), F.lit(files_per_day))
    (lines.repartition("date", bucket)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
