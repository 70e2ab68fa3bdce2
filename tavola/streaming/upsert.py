"""A sales-line table kept current by merging feed deliveries into it by ``line_id``.

Tills number their lines in order, so the table is partitioned by ranges of ``line_id``: a day's
deliveries, mostly new lines and resends of recent ones, fall into few ranges. A merge reads and
rewrites those alone. Ids in any other order give the same table, from larger merges.

A merge takes the deliveries of every arrival day after the last applied one, which is recorded
once all ranges are written. Each range also keeps the day up to which it was merged. So a run
that broke off halfway is repeated without counting any delivery twice.

Merging several arrival days at once gives the same table as merging them one day at a
time (the latest delivery wins either way), so a catch-up run does one merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.parsing import utc_date
from tavola.session import materialize
from tavola.sources.till_feed import CLEAN_COLUMNS, RAW_FIELDS, parse_lines
from tavola.streaming.feed import _match, _repeated

STORED = ("line_id bigint, arrived_at timestamp, store_id bigint, till string, date string, item_name string, category string, "
          "quantity string, unit_price string, deliveries bigint, merged_until date, id_range bigint")
IDS_PER_RANGE = 10_000_000
SLICES = 16


class SalesLineTable:
    """The table below the folder ``root``. A table keeps the ``ids_per_range`` it began with."""

    def __init__(self, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.root, self.ids_per_range = root.rstrip("/"), ids_per_range

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def last_day(self, spark: SparkSession) -> dt.date | None:
        """The last arrival day that is applied in full."""
        return self._read(spark, "applied", "day date").agg(F.max("day")).first()[0]

    def _pending(self, feed: DataFrame, until_day) -> DataFrame:
        """Deliveries that their range has not merged yet, with ``arrival_day`` and ``id_range``."""
        spark, day = feed.sparkSession, utc_date("arrived_at")
        last, stored = self.last_day(spark), self._read(spark, "lines", STORED)
        if last is not None:
            feed, stored = feed.where(day > F.lit(last)), stored.where(F.col("merged_until") > F.lit(last))
        if until_day is not None:
            feed = feed.where(day <= F.lit(until_day).cast("date"))
        feed = feed.withColumn("arrival_day", day).withColumn("id_range", F.expr(f"line_id div {self.ids_per_range}"))
        ahead = materialize(stored.groupBy("id_range").agg(F.max("merged_until").alias("merged_until")))
        if ahead.isEmpty():
            return feed
        return feed.join(ahead, "id_range", "left").where("merged_until is null or arrival_day > merged_until").drop("merged_until")

    def merge(self, spark: SparkSession, feed: DataFrame, until_day=None) -> bool:
        """Apply the arrival days after the last applied one; False when nothing was pending."""
        pending = self._pending(feed, until_day)
        ranges = materialize(pending.groupBy("id_range").agg(F.max("arrival_day").alias("newest")))
        newest, low, high = ranges.agg(F.max("newest"), F.min("id_range"), F.max("id_range")).first()
        if newest is None:
            return False
        stored = self._read(spark, "lines", STORED).where(F.col("id_range").between(low, high))
        stored = stored.join(ranges, "id_range", "left_semi")
        merged = self._latest(pending, stored).withColumns({"merged_until": F.lit(newest), "id_range": F.expr(f"line_id div {self.ids_per_range}")})
        # A range is written in slices of neighbouring ids, so that no task has to sort all of it.
        (merged.withColumn("slice", F.expr(f"line_id div {max(self.ids_per_range // SLICES, 1)}"))
         .hint("rebalance", "id_range", "slice").drop("slice").sortWithinPartitions("id_range", "line_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(f"{self.root}/lines"))
        self._record(spark, newest)
        return True

    def _latest(self, pending: DataFrame, stored: DataFrame) -> DataFrame:
        """The latest delivery of each line and how many there were.

        Most lines are delivered once. Only the others are grouped, which sorts whole rows; to find them takes their ids alone.
        """
        columns = ["line_id", "arrived_at", *RAW_FIELDS, "deliveries"]
        versions = pending.withColumn("deliveries", F.lit(1).cast("bigint")).select(columns).unionByName(stored.select(columns))
        again = _repeated(pending.select("line_id", F.lit(0).alias("earlier")).unionByName(stored.select("line_id", F.lit(1).alias("earlier"))))
        latest = (_match(versions, again, ["line_id"], "left_semi").groupBy("line_id")
                  .agg(F.max_by(F.struct("arrived_at", *RAW_FIELDS), "arrived_at").alias("d"), F.sum("deliveries").alias("deliveries"))
                  .select("line_id", "d.*", "deliveries"))
        return _match(versions, again, ["line_id"], "left_anti").unionByName(latest)

    def _record(self, spark: SparkSession, day: dt.date) -> None:
        spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(f"{self.root}/applied")

    def table(self, spark: SparkSession) -> DataFrame:
        """Current clean lines with the arrival of their kept delivery and delivery count.
        A line whose latest delivery has an unusable date is absent."""
        return (parse_lines(self._read(spark, "lines", STORED)).where(F.col("date").isNotNull())
                .select(*CLEAN_COLUMNS, "arrived_at", "deliveries"))
