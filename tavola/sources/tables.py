"""Declared schemas of the raw inputs and a reader that tolerates a missing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("till", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("pos_ref", T.StringType()),
])

RECEIPTS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
])

STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("seats", T.IntegerType()),
])

MENU_SCHEMA = T.StructType([
    T.StructField("dish_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DecimalType(9, 2)),
    T.StructField("introduced_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
])

NOTES_SCHEMA = T.StructType([
    T.StructField("item_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("description", T.StringType()),
])

TEMPLATES_SCHEMA = T.StructType([
    T.StructField("template_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("template", T.StringType()),
])

REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("reply", T.StringType()),
])

EXPORTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "till_feed": FEED_SCHEMA,
    "receipt_lines": RECEIPTS_SCHEMA,
    "stores": STORES_SCHEMA,
    "menu_dishes": MENU_SCHEMA,
    "dish_notes": NOTES_SCHEMA,
    "post_templates": TEMPLATES_SCHEMA,
    "model_replies": REPLIES_SCHEMA,
    "export_files": EXPORTS_SCHEMA,
    "workbook_files": WORKBOOKS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    With ``missing_ok`` a table that does not exist yields an empty frame of the same schema,
    so a channel with no deliveries contributes no rows instead of failing the job.
    """
    schema = SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(base, name))
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
