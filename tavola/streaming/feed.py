"""The till feed as an unbounded stream.

Every micro-batch is handled by ``foreachBatch``:

1. its deliveries are cleaned one by one (no latest-delivery choice). Copies, which are equal in
   ``(line_id, arrived_at)``, are dropped, also those of a delivery that came in an earlier batch. Keys
   alone are shuffled to find them; only deliveries of repeated keys are compared;
2. good deliveries are written to a delivery log and bad-date ones to a quarantine table,
   each under a folder named by the batch id and overwritten if the batch is replayed, so a
   restart from the checkpoint never duplicates or loses a batch;
3. each derived table takes in by how much the batch changes its figures. A line that is delivered again
   is taken out where it counted before and put in where it counts now. These changes are kept by batch too,
   and the figures of the months (weeks for the weekly totals) that they touch are summed up anew.

The stream's event time is ``arrived_at``. A delivery is on time when it arrives before
00:00 UTC of the fourth day after its sales date; later ones are set aside as late.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tavola.functions.parsing import parse_sales_date, utc_date, utc_day_start, utc_hour, week_monday
from tavola.session import materialize
from tavola.sources.tables import FEED_SCHEMA
from tavola.sources.till_feed import parse_lines

GRACE_DAYS = 4
BROADCAST_KEYS = 2_000_000
DELIVERY = ["line_id", "arrived_at"]
DELIVERY_COLUMNS = ["line_id", "arrived_at", "store_id", "date", "till", "item_name", "category",
                    "quantity", "unit_price", "revenue"]
LOG = ("line_id bigint, arrived_at timestamp, store_id bigint, date date, till string, item_name string, category string, "
       "quantity bigint, unit_price decimal(18,4), revenue decimal(38,4), batch bigint")
SALES = "revenue decimal(38,4), quantity bigint, lines bigint"
# Keys and figures of each derived table's changes.
CHANGES = {
    "daily": ("store_id bigint, date date", f"{SALES}, late_deliveries bigint"),
    "weekly": ("store_id bigint, week_start date, item_name string", SALES),
    "hourly": ("store_id bigint, hour timestamp", "deliveries bigint, lines bigint, repeats bigint"),
}
WEEKS = f"store_id bigint, {SALES}, top_item string, week_start date"


def feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The feed folder as a stream with the feed's declared schema; None takes all new files in one batch."""
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return spark.readStream.schema(FEED_SCHEMA).options(**limit).parquet(source_dir)


def on_time(date_col, arrived_col):
    return F.col(arrived_col) < utc_day_start(F.date_add(F.col(date_col), GRACE_DAYS))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _closed(horizon: Column) -> Column:
    """Whether a week's last sales day has no grace period left at ``horizon``."""
    return utc_day_start(F.date_add("week_start", 6 + GRACE_DAYS)) <= horizon


def _repeated(keys: DataFrame) -> DataFrame:
    """Those of a batch's ``keys`` that occur more than once, as ``again_...`` columns; ``again_earlier`` is 1 for those of earlier batches.

    ``keys`` has the key's columns and ``earlier``: 0 in the batch, 1 before it. Most deliveries come once. Only the
    rows of these keys need to be grouped, so that all others stay where they are read.
    """
    names = [c for c in keys.columns if c != "earlier"]
    found = (keys.groupBy(*names).agg(F.count("*").alias("times"), F.min("earlier").alias("first"), F.max("earlier").alias("earlier"))
             .where("times > 1 and first = 0"))
    found = materialize(found.select([F.col(c).alias(f"again_{c}") for c in [*names, "earlier"]]))
    return F.broadcast(found) if found.count() <= BROADCAST_KEYS else found


def _match(rows: DataFrame, repeated: DataFrame, names: Sequence[str], how: str) -> DataFrame:
    """Join ``rows`` with what :func:`_repeated` found, by the key columns ``names``."""
    return rows.join(repeated, reduce(and_, [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in names]), how)


def _recounted(now: DataFrame, earlier: DataFrame, rank: Column, columns: Sequence[str]) -> DataFrame:
    """Which delivery of a line counts, as far as a batch changes it.

    The delivery with the highest ``rank`` counts. Gives its ``columns`` with ``sign`` 1, and those of the one that
    counted before with ``sign`` -1. Only lines that were delivered more than once are grouped.
    """
    repeated = _repeated(now.select("line_id", F.lit(0).alias("earlier")).unionByName(earlier.select("line_id", F.lit(1).alias("earlier"))))

    def counting(deliveries: DataFrame, sign: int, name: str) -> DataFrame:
        best = (_match(deliveries, repeated, ["line_id"], "left_semi").groupBy("line_id")
                .agg(F.max(rank).alias("rank"), *[F.max_by(c, rank).alias(c) for c in columns]))
        return best.select("line_id", F.struct(F.lit(sign).alias("sign"), *columns, "rank").alias(name))

    changed = (counting(now, 1, "new").join(counting(earlier, -1, "old"), "line_id", "left")
               .where(F.col("old").isNull() | (F.col("new.rank") > F.col("old.rank")))
               .select(F.explode(F.array("new", "old")).alias("d")).where("d is not null").select("d.*").drop("rank"))
    return _match(now, repeated, ["line_id"], "left_anti").select(F.lit(1).alias("sign"), *columns).unionByName(changed)


def _signed(column: str) -> Column:
    return F.when(F.col("sign") < 0, F.negative(column)).otherwise(F.col(column)).alias(column)


@dataclass
class FeedViews:
    """Folders of a feed stream's outputs below ``root``.

    ``deliveries``: distinct good deliveries; ``quarantine``: bad-date deliveries;
    ``late``: deliveries past the grace period; ``daily``, ``weekly``, ``hourly``: the
    derived tables. ``views`` picks which derived tables to maintain.
    """

    root: str
    views: Sequence[str] = field(default_factory=lambda: ("daily", "weekly", "hourly"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, spark: SparkSession, name: str, schema: str = LOG) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, by: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(self.path(name))

    def _write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, last = batch.agg(F.min(F.unix_micros("arrived_at")), F.max(F.unix_micros("arrived_at"))).first()
        if first is None:
            return
        # Copies arrived at the same instant, so only the log's deliveries of the batch's own time are compared.
        span = F.col("arrived_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        batch = batch.withColumn("dated", parse_sales_date("date").isNotNull())
        key = [*DELIVERY, "dated"]
        keys = batch.select(*key, F.lit(0).alias("earlier"))
        for name, dated in (("deliveries", True), ("quarantine", False)):
            known = self._read(spark, name).where((F.col("batch") < batch_id) & span)
            keys = keys.unionByName(known.select(*DELIVERY, F.lit(dated).alias("dated"), F.lit(1).alias("earlier")))
        repeated = _repeated(keys)
        once = _match(batch.where("dated"), repeated, key, "left_anti")
        others = materialize(_match(batch, repeated, key, "left").where("again_earlier = 0 or (again_earlier is null and not dated)")
                             .select(*batch.columns).dropDuplicates(key))
        for name, part in (("deliveries", once.unionByName(others.where("dated"))), ("quarantine", others.where("not dated"))):
            self._write_batch(parse_lines(part).select(*DELIVERY_COLUMNS), name, batch_id)
        log = self._read(spark, "deliveries")
        now, earlier = log.where(F.col("batch") == batch_id), log.where(F.col("batch") < batch_id)
        self._write_batch(now.where(~on_time("date", "arrived_at")).drop("batch"), "late", batch_id)
        if "daily" in self.views:
            self._refresh_daily(now, earlier, batch_id)
        if "weekly" in self.views:
            self._refresh_weekly(now, earlier, batch_id)
        if "hourly" in self.views:
            undated = self._read(spark, "quarantine")
            self._refresh_hourly(now.unionByName(undated.where(F.col("batch") == batch_id)),
                                 earlier.unionByName(undated.where(F.col("batch") < batch_id)), first, last, batch_id)

    def _changes(self, spark: SparkSession, view: str) -> DataFrame:
        return self._read(spark, f"{view}_changes", ", ".join([*CHANGES[view], "part string", "batch bigint"]))

    def _add(self, changes: DataFrame, view: str, part: Column, batch_id: int) -> None:
        """Keep by how much a batch changes the figures of ``view``. ``part`` names what is summed up together."""
        keys, figures = map(_names, CHANGES[view])
        sums = changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in figures])
        self._write_batch(sums.select("*", part.alias("part")), f"{view}_changes", batch_id)

    def _sums(self, changes: DataFrame, view: str) -> DataFrame:
        keys, figures = CHANGES[view]
        return changes.groupBy(*_names(keys), "part").agg(*[F.sum(name).cast(kind).alias(name) for name, kind in (c.split() for c in figures.split(", "))])

    def _restate(self, spark: SparkSession, view: str, batch_id: int) -> None:
        """Sum up the months that a batch touched. Days left without a counted line keep a row, which no reader returns."""
        changes = self._changes(spark, view)
        touched = changes.where(F.col("batch") == batch_id).select("part").distinct()
        self._write(self._sums(changes.join(touched, "part", "left_semi"), view).hint("rebalance", "part"), view, "part")

    def _on_time_changes(self, now: DataFrame, earlier: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Changes to the sales by each line's latest on-time delivery."""
        in_time = on_time("date", "arrived_at")
        counted = _recounted(now.where(in_time), earlier.where(in_time), F.unix_micros("arrived_at"), ["store_id", *columns, "revenue", "quantity"])
        return counted.select("store_id", *columns, _signed("revenue"), _signed("quantity"), F.col("sign").alias("lines"))

    def _refresh_daily(self, now: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        late = now.where(~on_time("date", "arrived_at")).select("store_id", "date", F.lit(1).alias("late_deliveries"))
        changes = self._on_time_changes(now, earlier, ["date"]).unionByName(late, allowMissingColumns=True)
        self._add(changes.fillna(0, ["revenue", "quantity", "lines", "late_deliveries"]), "daily", F.date_format("date", "yyyy-MM"), batch_id)
        self._restate(now.sparkSession, "daily", batch_id)

    def _refresh_weekly(self, now: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        """Emit the weeks that closed with this batch: their last sales day's grace period
        ended before the latest arrival seen. A closed week is written again only if a line of
        it was delivered anew for another week."""
        spark = now.sparkSession
        lines = self._on_time_changes(now, earlier, ["date", "item_name"]).withColumn("week_start", week_monday("date"))
        self._add(lines, "weekly", F.col("week_start").cast("string"), batch_id)
        horizon = now.unionByName(earlier).agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        changes = self._changes(spark, "weekly").where(_closed(F.timestamp_micros(F.lit(horizon).cast("bigint"))))
        emitted = self._read(spark, "weekly", WEEKS).select("week_start").distinct()
        due = (changes.where(F.col("batch") == batch_id).select("week_start")
               .unionByName(changes.select("week_start").distinct().join(emitted, "week_start", "left_anti")).distinct())
        weeks = self._weekly_totals(changes.join(due, "week_start", "left_semi")).localCheckpoint()
        self._write(weeks.hint("rebalance", "week_start"), "weekly", "week_start")

    def _weekly_totals(self, changes: DataFrame) -> DataFrame:
        """Totals and top item per store and week."""
        sold = F.col("item_name").isNotNull() & (F.col("lines") > 0)
        return (self._sums(changes, "weekly").groupBy("store_id", "week_start")
                .agg(F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"),
                     F.sum("lines").cast("bigint").alias("lines"),
                     F.min(F.when(sold, F.struct(F.negative("revenue"), F.col("item_name").alias("i"))))["i"].alias("top_item")))

    def _refresh_hourly(self, now: DataFrame, earlier: DataFrame, first: int, last: int, batch_id: int) -> None:
        """Count the batch's arrivals. All deliveries of a line but its first one are repeats."""
        hour = utc_hour("arrived_at").alias("hour")
        in_hours = earlier.where((F.col("arrived_at") >= utc_hour(F.timestamp_micros(F.lit(first))))
                                 & (F.col("arrived_at") < F.timestamp_micros(F.lit(last + 3_600_000_000))))
        key = ["line_id", "store_id", "hour"]
        lines = now.select("line_id", "store_id", hour).distinct().join(in_hours.select("line_id", "store_id", hour), key, "left_anti")
        firsts = _recounted(now, earlier, -F.unix_micros("arrived_at"), ["store_id", "arrived_at"])
        counts = lambda deliveries, lines, repeats: [c.cast("bigint").alias(n) for c, n in zip((deliveries, lines, repeats), ("deliveries", "lines", "repeats"))]
        none, one = F.lit(0), F.lit(1)
        changes = (now.select("store_id", hour, *counts(one, none, one))
                   .unionByName(lines.select("store_id", "hour", *counts(none, one, none)))
                   .unionByName(firsts.select("store_id", hour, *counts(none, none, -F.col("sign")))))
        self._add(changes, "hourly", F.date_format(utc_date("hour"), "yyyy-MM"), batch_id)
        self._restate(now.sparkSession, "hourly", batch_id)

    def start(self, source: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run the stream over everything available now, then stop (resumable)."""
        return (source.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def deliveries(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "deliveries").select(*DELIVERY_COLUMNS)

    def _view(self, spark: SparkSession, view: str) -> DataFrame:
        keys, figures = CHANGES[view]
        return self._read(spark, view, f"{keys}, {figures}, part string").where("lines > 0").drop("part")

    def daily(self, spark: SparkSession) -> DataFrame:
        return self._view(spark, "daily")

    def weekly(self, spark: SparkSession) -> DataFrame:
        """All weeks: closed ones as emitted, and those still open from the deliveries so far."""
        closed = self._read(spark, "weekly", WEEKS)
        still_open = self._changes(spark, "weekly").join(closed.select("week_start").distinct(), "week_start", "left_anti")
        return (closed.unionByName(self._weekly_totals(still_open)).where("lines > 0")
                .select("store_id", "week_start", "revenue", "quantity", "lines", "top_item"))

    def hourly(self, spark: SparkSession) -> DataFrame:
        return self._view(spark, "hourly")


def run_feed_stream(spark: SparkSession, source_dir: str, root: str, views: Sequence[str] = (),
                    files_per_trigger: int | None = 1) -> FeedViews:
    """Process whatever the feed folder holds now (resuming from ``root``'s checkpoint)."""
    target = FeedViews(root, tuple(views))
    query = target.start(feed_stream(spark, source_dir, files_per_trigger), f"{root}/_checkpoint")
    query.awaitTermination()
    return target
