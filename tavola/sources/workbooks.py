"""Spreadsheet workbooks (.xlsx): read the first sheet of each file in parallel and clean it.

Spark has no spreadsheet source, so each workbook is unpacked inside a ``mapInPandas`` task
with ``zipfile`` and ``xml.etree``, row by row: the first sheet's cells become text plus a "was a
number" flag. Serial dates (1900 or 1904 system), number truncation and text coercion are
then Spark expressions shared with the other channels. A workbook that cannot be opened
yields no rows and is reported by :func:`unreadable_workbooks`.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from typing import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.parsing import (
    line_revenue, parse_sales_date, PRICE_TYPE, usable_price, usable_quantity,
)
from tavola.functions.tasks import ship_by_value

REQUIRED = ["date", "item_name", "category", "quantity", "unit_price"]
ROWS_AT_ONCE = 10_000
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("date_system", T.IntegerType()),
    *[f for c in REQUIRED for f in (T.StructField(c, T.StringType()),
                                    T.StructField(f"{c}_is_number", T.BooleanType()))],
    T.StructField("missing_columns", T.StringType()),
])

BOOK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("date_system", T.IntegerType()),
    T.StructField("header", T.StringType()),
    T.StructField("data_rows", T.LongType()),
    T.StructField("sheets", T.IntegerType()),
    T.StructField("missing_columns", T.StringType()),
])

LINE_COLUMNS = ["path", "row_no", "store_id", "date", "item_name", "category", "quantity",
                "unit_price", "revenue"]


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.findall(".//{*}t"))


def _elements(file, name: str) -> Iterator[ElementTree.Element]:
    """The elements called ``name`` of an XML file, one at a time; each is forgotten once the next is asked for."""
    above: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(file, ("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag.rpartition("}")[2] == name:
            yield element
            element.clear()
            if above:
                above[-1].remove(element)


def _sheet_rows(sheet, shared: list[str]) -> Iterator[dict[int, tuple[str, bool]]]:
    """The rows of a sheet as ``(text, is_number)`` by column position. A reference to a shared string that is missing is an empty cell."""
    for row in _elements(sheet, "row"):
        cells = {}
        pos = 0
        for c in row.findall("{*}c"):
            ref = c.get("r")
            pos = _column_index(ref) if ref else pos
            kind = c.get("t", "n")
            v = c.find("{*}v")
            if kind == "inlineStr":
                node = c.find("{*}is")
                value = (_text_of(node), False) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                at = int(v.text) if v.text.strip().isdigit() else len(shared)
                value = (shared[at], False) if at < len(shared) else None
            elif kind == "n":
                value = (v.text, True)
            elif kind == "b":
                value = ("TRUE" if v.text.strip() == "1" else "FALSE", False)
            else:
                value = (v.text, False)
            if value is not None:
                cells[pos] = value
            pos += 1
        yield cells


def _first_sheet(data: bytes):
    """(date system, sheet count, iterator of rows) of a workbook.

    Raises on anything that is not a readable workbook, before the first row is given out:
    the parts are first looked through for damage without keeping anything of them.
    """
    book = zipfile.ZipFile(io.BytesIO(data))
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    pr = wb.find("{*}workbookPr")
    flag = (pr.get("date1904") if pr is not None else None) or "0"
    date_system = 1904 if flag.lower() in ("1", "true") else 1900
    sheets = wb.findall("{*}sheets/{*}sheet")
    if not sheets:
        raise ValueError("no sheets")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    target = targets[sheets[0].get(REL_NS)]
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    strings = [name for name in ("xl/sharedStrings.xml",) if name in book.namelist()]
    for name in (part, *strings):
        with book.open(name) as file:
            expat.ParserCreate().ParseFile(file)
    shared = [_text_of(si) for name in strings for si in _elements(book.open(name), "si")]
    return date_system, len(sheets), _sheet_rows(book.open(part), shared)


def _cell_frame(columns: dict) -> pd.DataFrame:
    frame = pd.DataFrame(columns, columns=CELL_SCHEMA.names)
    return frame.astype({"date_system": "Int32", **{f"{c}_is_number": "boolean" for c in REQUIRED}})


def _cell_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in frames of at most ``ROWS_AT_ONCE``, which with one workbook's file and strings is all a task holds.

    Row 0 of a workbook stands for the file itself.
    """
    def add(**values):
        for name, column in out.items():
            column.append(values.get(name))

    out = {k: [] for k in CELL_SCHEMA.names}
    for path, store_id, content in ((p, s, c) for pdf in batches for p, s, c in zip(pdf["path"], pdf["store_id"], pdf["content"])):
        try:
            date_system, _, rows = _first_sheet(bytes(content))
        except Exception:
            add(path=path, store_id=store_id, row_no=0)
            continue
        header = {}
        for pos, (text, _) in sorted(next(rows, {}).items()):
            header.setdefault(text.strip(), pos)
        add(path=path, store_id=store_id, row_no=0, date_system=date_system, missing_columns=",".join(c for c in REQUIRED if c not in header))
        for n, cells in enumerate(filter(None, rows), start=1):
            found = {c: cells.get(header.get(c, -1)) or (None, False) for c in REQUIRED}
            add(path=path, store_id=store_id, row_no=n, date_system=date_system, **{c: text for c, (text, _) in found.items()},
                **{f"{c}_is_number": bool(is_number) for c, (_, is_number) in found.items()})
            if len(out["path"]) >= ROWS_AT_ONCE:
                yield _cell_frame(out)
                out = {k: [] for k in CELL_SCHEMA.names}
    if out["path"]:
        yield _cell_frame(out)


def _inspect_books(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {k: [] for k in BOOK_SCHEMA.names}
        for path, store_id, content in zip(pdf["path"], pdf["store_id"], pdf["content"]):
            out["path"].append(path)
            out["store_id"].append(store_id)
            try:
                date_system, sheets, rows = _first_sheet(bytes(content))
            except Exception:
                for k in ("readable", "date_system", "header", "data_rows", "sheets", "missing_columns"):
                    out[k].append(False if k == "readable" else None)
                continue
            header = [text for _, (text, _) in sorted(next(rows, {}).items())]
            out["readable"].append(True)
            out["date_system"].append(date_system)
            out["header"].append(",".join(header))
            out["data_rows"].append(sum(1 for r in rows if r))
            out["sheets"].append(sheets)
            names = {text.strip() for text in header}
            out["missing_columns"].append(",".join(c for c in REQUIRED if c not in names))
        frame = pd.DataFrame(out, columns=BOOK_SCHEMA.names)
        yield frame.astype({"data_rows": "Int64", "date_system": "Int32", "sheets": "Int32"})


def books_and_rows(books: DataFrame) -> DataFrame:
    """The first sheet's data rows as text with number flags, and a row 0 for each workbook.

    Row 0 has the required columns that the sheet lacks in ``missing_columns``, which is null if
    the workbook cannot be opened. So one reading of a file tells both what it holds and what is wrong.
    """
    return books.select("path", "store_id", "content").mapInPandas(_cell_rows, CELL_SCHEMA)


def is_unreadable() -> Column:
    """Whether a row of :func:`books_and_rows` stands for a workbook that cannot be opened."""
    return (F.col("row_no") == 0) & F.col("missing_columns").isNull()


def sheet_rows(books: DataFrame) -> DataFrame:
    """First-sheet data rows of every readable workbook, as text with number flags."""
    return books_and_rows(books).where("row_no > 0").drop("missing_columns")


def _serial_date(text: Column, system: Column) -> Column:
    epoch = F.when(system == 1904, F.lit("1904-01-01").cast("date")).otherwise(F.lit("1899-12-30").cast("date"))
    serial = F.floor(text.try_cast("double"))
    return F.when(serial.isNotNull() & (F.abs(serial) < 3_000_000),
                  F.date_add(epoch, serial.cast("int")))


def with_cleaning(rows: DataFrame) -> DataFrame:
    """Typed values of sheet rows plus flags of what cleaning changed."""
    num = lambda c: F.col(f"{c}_is_number")
    exact = lambda c: F.when(num(c), F.col(c).try_cast("decimal(38,12)"))
    quantity = F.coalesce(exact("quantity").try_cast("bigint"), F.when(~num("quantity"), usable_quantity("quantity")))
    price = F.coalesce(F.round(exact("unit_price"), 4).try_cast(PRICE_TYPE), F.when(~num("unit_price"), usable_price("unit_price")))
    return (rows
            .withColumn("bad_quantity", quantity.isNull())
            .withColumn("bad_price", price.isNull())
            .withColumn("date", F.when(num("date"), _serial_date(F.col("date"), F.col("date_system")))
                        .otherwise(parse_sales_date("date")))
            .withColumn("quantity", F.coalesce(quantity, F.lit(0)).cast("bigint"))
            .withColumn("unit_price", F.coalesce(price, F.lit(0).cast(PRICE_TYPE)).cast(PRICE_TYPE))
            .withColumn("revenue", line_revenue("quantity", "unit_price")))


def clean_sheet_rows(rows: DataFrame, keep=()) -> DataFrame:
    """Clean sales lines from sheet rows; bad dates dropped."""
    return with_cleaning(rows).where(F.col("date").isNotNull()).select(*LINE_COLUMNS, *keep)


def ingest_workbooks(books: DataFrame, keep=()) -> DataFrame:
    """Clean sales lines of every readable workbook's first sheet; bad dates dropped."""
    return clean_sheet_rows(sheet_rows(books), keep)


def workbook_checks(books: DataFrame) -> DataFrame:
    """One row per workbook: readable, date system, header, data rows, sheet count, missing columns."""
    return books.select("path", "store_id", "content").mapInPandas(_inspect_books, BOOK_SCHEMA)


def unreadable_workbooks(books: DataFrame) -> DataFrame:
    """Workbooks that could not be opened as spreadsheets, to be listed as warnings."""
    return workbook_checks(books).where(~F.col("readable")).select("path", "store_id")


ship_by_value(__name__)
