"""CSV export files picked up from a folder as they land, each new file ingested once.

The folder is read with Spark's ``binaryFile`` source as a stream, so the stream's
checkpoint remembers which files were processed. A file whose content equals an earlier
file of the same store (by arrival, then path) adds nothing: content digests of ingested
files are kept in a table beside the output and consulted by every batch.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tavola.sources import csv_exports


BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def _without_scheme(path):
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path)


def export_file_stream(spark: SparkSession, folder: str, stores: DataFrame, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Files landing under ``folder/<...>/<store_code>/<name>.csv`` as export-file rows.

    ``path`` is relative to ``folder``; ``exported_at`` is the file's modification time. A batch takes files
    up to a total size, not number: exports are small, and each batch has costs of its own.
    """
    root = re.escape(_without_scheme(folder).rstrip("/")) + "/"
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
             .option("recursiveFileLookup", "true").option("maxBytesPerTrigger", bytes_per_trigger)
             .load(folder))
    rel = F.regexp_replace(F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:", ""), "^/*" + root.lstrip("/"), "")
    code = F.element_at(F.split("path", "/"), -2)
    return (files.select(rel.alias("path"), code.alias("store_code"),
                         F.col("modificationTime").alias("exported_at"),
                         F.decode("content", "UTF-8").alias("content"))
            .join(stores.select("store_id", "store_code"), "store_code", "inner")
            .select("path", "store_id", "exported_at", "content"))


class ExportIngest:
    """Appends the rows of every new, non-repeated export file below ``root``."""

    def __init__(self, root: str):
        self.root = root

    def _seen(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        try:
            seen = spark.read.parquet(f"{self.root}/digests")
        except AnalysisException:
            return None
        return seen.where(F.col("batch") != batch_id).select("store_id", "digest")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.withColumn("digest", F.sha2("content", 256)).persist()
        first = (files.groupBy("store_id", "digest")
                 .agg(F.min(F.struct("exported_at", "path"))["path"].alias("path")))
        fresh = files.join(first.select("path"), "path", "left_semi")
        seen = self._seen(spark, batch_id)
        if seen is not None:
            fresh = fresh.join(seen, ["store_id", "digest"], "left_anti")
        fresh = fresh.persist()
        (fresh.select("store_id", "digest", "path").withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{self.root}/digests"))
        rows = csv_exports.ingest_exports(fresh).withColumn("batch", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{self.root}/sales"))
        fresh.unpersist()
        files.unpersist()

    def start(self, source: DataFrame) -> StreamingQuery:
        return (source.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start())

    def sales(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.parquet(f"{self.root}/sales").select(*csv_exports.LINE_COLUMNS)
        except AnalysisException:
            return spark.createDataFrame([], csv_exports.ingest_exports(
                spark.createDataFrame([], "path string, store_id bigint, exported_at timestamp, content string")).schema)


def run_export_stream(spark: SparkSession, folder: str, stores: DataFrame, root: str) -> ExportIngest:
    """Ingest whatever the folder holds now, resuming from ``root``'s checkpoint."""
    target = ExportIngest(root)
    target.start(export_file_stream(spark, folder, stores)).awaitTermination()
    return target
