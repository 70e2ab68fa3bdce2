"""Weekly CSV exports: parse each file in parallel, bind by header name, clean the values.

A file is one row ``(path, store_id, exported_at, content)``, from the ``export_files``
table or from a folder (:mod:`tavola.sources.folders`). Files are parsed
inside ``mapInPandas`` tasks, one file per call to the standard ``csv`` reader, because
each file has its own header layout (a single Spark CSV read would apply one header to
every file). Only the field splitting happens in Python; NA handling, date parsing and
number coercion are Spark expressions shared with the till feed.
"""

from __future__ import annotations

import csv
import io
import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.parsing import (
    NA_TOKENS, coerce_price, coerce_quantity, line_revenue, parse_sales_date, usable_price, usable_quantity,
)
from tavola.functions.tasks import ship_by_value

REQUIRED = ["date", "item_name", "category", "quantity", "unit_price"]

ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in REQUIRED],
    T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fields", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
])

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("header", T.StringType()),
    T.StructField("data_rows", T.LongType()),
    T.StructField("long_rows", T.LongType()),
    T.StructField("short_rows", T.LongType()),
    T.StructField("missing_columns", T.StringType()),
])

LINE_COLUMNS = ["path", "row_no", "store_id", "date", "item_name", "category", "quantity",
                "unit_price", "revenue"]


def records(content: str):
    """Header and data records of one CSV text; blank lines skipped, BOM ignored."""
    if content.startswith("﻿"):
        content = content[1:]
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))
    header = None
    rows = []
    for rec in csv.reader(io.StringIO(content, newline="")):
        if not rec or (len(rec) == 1 and rec[0].strip() == ""):
            continue
        if header is None:
            header = list(rec)
        else:
            rows.append(rec)
    return header or [], rows


def _na(value):
    return None if value is None or value in NA_TOKENS else value


def row_table(path: str, store_id: int | None, header: list[str], rows: list[tuple[int, list[str]]]) -> pd.DataFrame:
    """Numbered records of one file with their fields bound to the columns that its header names."""
    index: dict[str, int] = {}
    for i, name in enumerate(header):
        index.setdefault(name, i)
    out = {"path": [path] * len(rows), "store_id": [store_id] * len(rows), "row_no": [n for n, _ in rows]}
    for col in REQUIRED:
        i = index.get(col, math.inf)
        out[col] = [_na(rec[i]) if i < len(rec) else None for _, rec in rows]
    extra = [(name, i) for name, i in index.items() if name not in REQUIRED]
    out["extra"] = [{name: _na(rec[i]) for name, i in extra if i < len(rec)} for _, rec in rows]
    out["fields"] = [len(rec) for _, rec in rows]
    return pd.DataFrame(out | {"width": len(header)}, columns=ROW_SCHEMA.names)


def _split_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, store_id, content in zip(pdf["path"], pdf["store_id"], pdf["content"]):
            header, rows = records(content or "")
            if rows:
                yield row_table(path, store_id, header, list(enumerate(rows, start=1)))


def _inspect_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {k: [] for k in FILE_SCHEMA.names}
        for path, store_id, content in zip(pdf["path"], pdf["store_id"], pdf["content"]):
            header, rows = records(content or "")
            out["path"].append(path)
            out["store_id"].append(store_id)
            out["header"].append(",".join(header))
            out["data_rows"].append(len(rows))
            out["long_rows"].append(sum(1 for r in rows if len(r) > len(header)))
            out["short_rows"].append(sum(1 for r in rows if len(r) < len(header)))
            out["missing_columns"].append(",".join(c for c in REQUIRED if c not in header))
        yield pd.DataFrame(out, columns=FILE_SCHEMA.names)


def split_export_rows(files: DataFrame) -> DataFrame:
    """Raw data rows of every file: the five sales fields as text (NA tokens as null), the
    other columns in ``extra``, with ``fields`` (row width) and ``width`` (header width)."""
    return files.select("path", "store_id", "content").mapInPandas(_split_rows, ROW_SCHEMA)


def clean_export_rows(rows: DataFrame, keep=()) -> DataFrame:
    """Cleaned sales lines of parsed export rows; rows with an unusable date are dropped."""
    return (with_cleaning(rows).where(F.col("date").isNotNull()).select(*LINE_COLUMNS, *keep))


def with_cleaning(rows: DataFrame) -> DataFrame:
    """Parsed export rows with typed values and the flags of what cleaning changed."""
    return (rows
            .withColumn("bad_quantity", usable_quantity("quantity").isNull())
            .withColumn("bad_price", usable_price("unit_price").isNull())
            .withColumn("date", parse_sales_date("date"))
            .withColumn("quantity", coerce_quantity("quantity"))
            .withColumn("unit_price", coerce_price("unit_price"))
            .withColumn("revenue", line_revenue("quantity", "unit_price")))


def ingest_exports(files: DataFrame) -> DataFrame:
    """Every export file's rows as clean sales lines (resent copies included)."""
    return clean_export_rows(split_export_rows(files))


def first_copies(files: DataFrame) -> DataFrame:
    """Per file, the path of the earliest-exported file of the same store with identical
    content (itself for a first copy). Only content digests are shuffled."""
    digested = files.select("path", "store_id", "exported_at", F.sha2("content", 256).alias("digest"))
    first = (digested.groupBy("store_id", "digest")
             .agg(F.min(F.struct("exported_at", "path"))["path"].alias("first_path")))
    return digested.join(first, ["store_id", "digest"], "inner").select("path", "store_id", "first_path")


def without_resends(files: DataFrame) -> DataFrame:
    """Export files minus later copies of an earlier file of the same store."""
    firsts = first_copies(files).where(F.col("path") == F.col("first_path")).select("path")
    return files.join(firsts, "path", "left_semi")


def inspect_exports(files: DataFrame) -> DataFrame:
    """One row per file: header layout, data rows, ragged rows, missing columns."""
    return files.select("path", "store_id", "content").mapInPandas(_inspect_files, FILE_SCHEMA)


def export_file_checks(files: DataFrame) -> DataFrame:
    """:func:`inspect_exports` with the earlier file that a resent one repeats."""
    summary = inspect_exports(files)
    resend = first_copies(files).select(
        "path", F.when(F.col("path") != F.col("first_path"), F.col("first_path")).alias("resend_of"))
    return summary.join(resend, "path", "left")


ship_by_value(__name__)
