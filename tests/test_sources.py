import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal

import pandas as pd

from tavola.sources import csv_exports, sales, till_feed, workbooks
from tavola.sources.tables import EXPORTS_SCHEMA, FEED_SCHEMA, WORKBOOKS_SCHEMA

T0 = dt.datetime(2026, 1, 5, 12, 0)


def feed_df(spark, rows):
    """Feed rows (line_id, store, arrived_at, date, item, quantity, price); other fields fixed."""
    full = [(lid, store, at, "T1", d, item, "C", q, p, "pos", "R-000000000000") for lid, store, at, d, item, q, p in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_date_quantity_price_rules(spark):
    # made-up deliveries covering the cleaning rules
    rows = [
        (1, 1, T0, "2026-02-16 13:05", "A", "2.7", "8.5"),
        (2, 1, T0, "2026-02-30", "A", "1", "1"),
        (3, 1, T0, " 2026-02-16T10:00:00 ", "A", "-2.7", "EUR 8.50"),
        (4, 1, T0, "31/12/2025", "A", "1", "1"),
        (5, 1, T0, "2026-02-16", "A", "abc", "8,50"),
        (6, 1, T0, "2026-02-16", "A", "", None),
        (7, 1, T0, "2026-02-16", "A", "inf", "0"),
        (8, 1, T0, "2026-02-16", "A", "1d", "1.23456"),
        (9, 1, T0, "2026-02-16", None, None, "NaN"),
        (10, 1, T0, None, "A", "1", "1"),
        (11, 1, T0, "2026-02-16", "A", "+3", "-2.5"),
        (12, 1, T0, "2026-02-16 25:99", "A", "1", "1"),
    ]
    got = {r.line_id: r for r in till_feed.clean_feed(feed_df(spark, rows)).collect()}
    assert set(got) == {1, 3, 5, 6, 7, 8, 9, 11}
    assert got[1].date == dt.date(2026, 2, 16) and got[1].quantity == 2 and got[1].unit_price == Decimal("8.5")
    assert got[1].revenue == Decimal("17.0")
    assert got[3].quantity == -2 and got[3].unit_price == 0
    assert (got[5].quantity, got[5].unit_price) == (0, 0)
    assert (got[6].quantity, got[6].unit_price) == (0, 0)
    assert got[7].quantity == 0 and got[8].quantity == 0 and got[8].unit_price == Decimal("1.2346")
    assert got[9].item_name is None and got[9].quantity == 0
    assert (got[11].quantity, got[11].unit_price, got[11].revenue) == (3, Decimal("-2.5"), Decimal("-7.5"))


def test_latest_delivery_wins_even_when_bad(spark):
    rows = [
        (1, 1, T0, "2026-02-16", "A", "1", "1"),
        (1, 1, T0 + dt.timedelta(days=1), "2026-02-17", "A", "5", "1"),
        (1, 1, T0 + dt.timedelta(days=1), "2026-02-17", "A", "5", "1"),
        (2, 1, T0, "2026-02-16", "B", "1", "1"),
        (2, 1, T0 + dt.timedelta(days=2), "bad", "B", "1", "1"),
    ]
    got = till_feed.clean_feed(feed_df(spark, rows), keep=("deliveries",)).collect()
    assert [(r.line_id, r.quantity, r.date, r.deliveries) for r in got] == [(1, 5, dt.date(2026, 2, 17), 3)]


# A made-up export: BOM, CRLF, quoted comma and quote, a quoted line break, NA tokens,
# a blank line, one row too long and one too short, columns in a different order, a note.
CSV_TEXT = ("﻿item_name,quantity,date,category,unit_price,note\r\n"
            "\"Soup, hot\",2,2026-02-16,Soups,3.50,\r\n"
            "\r\n"
            "\"Say \"\"cheese\"\"\",NA,2026-02-17 09:30,N/A,1,x\r\n"
            "Pie,3,2026-02-30,Bakery,2,\r\n"
            "\"Two\nlines\",1,2026-02-18,C,1,y,extra\r\n"
            "Short,1,2026-02-19\r\n")


def exports_df(spark, files):
    return spark.createDataFrame([(p, s, T0 + dt.timedelta(hours=i), c) for i, (p, s, c) in enumerate(files)],
                                 EXPORTS_SCHEMA)


def test_csv_export_binding_and_cleaning(spark):
    df = exports_df(spark, [("exports/K/1.csv", 7, CSV_TEXT)])
    rows = {r.row_no: r for r in csv_exports.ingest_exports(df).collect()}
    assert set(rows) == {1, 2, 4, 5}
    assert (rows[1].item_name, rows[1].quantity, rows[1].unit_price, rows[1].category) == ("Soup, hot", 2, Decimal("3.5"), "Soups")
    assert (rows[2].item_name, rows[2].quantity, rows[2].category, rows[2].date) == ('Say "cheese"', 0, None, dt.date(2026, 2, 17))
    assert rows[4].item_name == "Two\nlines" and rows[4].unit_price == 1
    assert rows[5].category is None and rows[5].unit_price == 0
    checks = csv_exports.export_file_checks(df).collect()[0]
    assert (checks.header, checks.data_rows, checks.long_rows, checks.short_rows, checks.missing_columns) == (
        "item_name,quantity,date,category,unit_price,note", 5, 1, 1, "")
    extra = {r.row_no: r.extra for r in csv_exports.split_export_rows(df).collect()}
    assert extra[3]["note"] is None and extra[2]["note"] == "x"


def test_long_csv_fields_are_read(spark):
    """The note is made up: one field longer than Python's csv module allows by default."""
    content = "date,item_name,category,quantity,unit_price,note\n2026-02-16,A,C,2,3.5," + "n" * 200_000 + "\n"
    row = csv_exports.ingest_exports(exports_df(spark, [("a.csv", 1, content)])).first()
    assert (row.item_name, row.quantity) == ("A", 2)


def test_resent_exports_are_skipped(spark):
    body = "date,item_name,category,quantity,unit_price\n2026-02-16,A,C,1,1\n"
    df = exports_df(spark, [("e/a.csv", 1, body), ("e/a-resent.csv", 1, body), ("e/b.csv", 2, body),
                            ("e/c.csv", 1, "date,item_name,category,quantity\n2026-02-16,A,C,1\n")])
    kept = sorted(r.path for r in csv_exports.without_resends(df).collect())
    assert kept == ["e/a.csv", "e/b.csv", "e/c.csv"]
    checks = {r.path: (r.resend_of, r.missing_columns) for r in csv_exports.export_file_checks(df).collect()}
    assert checks["e/a-resent.csv"] == ("e/a.csv", "") and checks["e/c.csv"] == (None, "unit_price")


def _xlsx(rows, date1904=False, shared=True):
    """A minimal made-up workbook: first sheet from ``rows`` (lists of str/float/None), plus a notes sheet."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if shared:
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}>{pr}<sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="N" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')
        if strings:
            sis = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sis}</sst>")
    return buf.getvalue()


def test_workbooks(spark):
    header = ["item_name", "date", "quantity", "unit_price", "category"]
    book_a = _xlsx([header, ["A", 45000, 2.9, 8.5, "C"], ["B", "2023-03-16 10:00", "3", "1,5", "C"],
                    [None, None, None, None, None], ["C", "nope", 1, 1, "C"], ["D", 45001, None, "2", None]])
    book_b = _xlsx([["date", "item_name", "category", "quantity", "unit_price"], [43538, "E", "C", -1.5, 3]],
                   date1904=True, shared=False)
    broken = book_a[: len(book_a) // 2]
    df = spark.createDataFrame([("a.xlsx", 1, T0, len(book_a), book_a), ("b.xlsx", 1, T0, len(book_b), book_b),
                                ("c.xlsx", 1, T0, len(broken), broken)], WORKBOOKS_SCHEMA)
    got = {(r.path, r.row_no): r for r in workbooks.ingest_workbooks(df).collect()}
    assert set(got) == {("a.xlsx", 1), ("a.xlsx", 2), ("a.xlsx", 4), ("b.xlsx", 1)}
    a1 = got[("a.xlsx", 1)]
    assert (a1.date, a1.quantity, a1.unit_price, a1.revenue) == (dt.date(2023, 3, 15), 2, Decimal("8.5"), Decimal("17.0"))
    a2 = got[("a.xlsx", 2)]
    assert (a2.date, a2.quantity, a2.unit_price) == (dt.date(2023, 3, 16), 3, 0)
    assert got[("a.xlsx", 4)].quantity == 0 and got[("a.xlsx", 4)].category is None
    b1 = got[("b.xlsx", 1)]
    assert (b1.date, b1.quantity) == (dt.date(2023, 3, 15), -1)
    checks = {r.path: r for r in workbooks.workbook_checks(df).collect()}
    assert (checks["a.xlsx"].readable, checks["a.xlsx"].date_system, checks["a.xlsx"].data_rows, checks["a.xlsx"].sheets) == (True, 1900, 4, 2)
    assert checks["a.xlsx"].header == ",".join(header)
    assert (checks["b.xlsx"].date_system, checks["c.xlsx"].readable, checks["c.xlsx"].header) == (1904, False, None)
    assert [r.path for r in workbooks.unreadable_workbooks(df).collect()] == ["c.xlsx"]


def test_large_workbooks_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_AT_ONCE", 1000)
    book = _xlsx([["date", "item_name", "category", "quantity", "unit_price"], *([45000, "A", "C", n, 1] for n in range(30_500))], shared=False)
    files = pd.DataFrame({"path": ["a", "b"], "store_id": [1, 2], "content": [book, book]})
    tracemalloc.start()
    sizes, last = [], []
    for piece in workbooks._cell_rows(iter([files])):
        sizes.append(len(piece))
        last += piece.row_no.tolist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [1000] * 61 + [2] and last == [*range(30_501)] * 2
    assert peak < 3 * len(book)  # all rows of one of them take ten times as much


def test_values_with_a_line_break_are_unusable(spark):
    rows = [(1, 1, T0, "2026-02-16\n", "A", "1", "1"), (2, 1, T0, " 2026-02-16 ", "A", "7\n", "8.5\n")]
    got = till_feed.clean_feed(feed_df(spark, rows)).collect()
    assert [(r.line_id, r.quantity, r.unit_price) for r in got] == [(2, 0, 0)]


def test_real_workbooks_match_their_cells(spark, sf001):
    from tavola.sources.tables import read_table
    books = read_table(spark, sf001, "workbook_files")
    checks = workbooks.workbook_checks(books).collect()
    rows = workbooks.sheet_rows(books).groupBy("path").count().collect()
    counts = {r.path: r["count"] for r in rows}
    for c in checks:
        if c.readable:
            assert counts.get(c.path, 0) == c.data_rows


def test_load_sales_channels_and_missing_tables(spark, tmp_path, sf001):
    from tavola.sources.tables import read_table
    feed = read_table(spark, sf001, "till_feed")
    empty_exports = spark.createDataFrame([], EXPORTS_SCHEMA)
    empty_books = spark.createDataFrame([], WORKBOOKS_SCHEMA)
    only_feed = sales.sales_lines(feed, empty_exports, empty_books)
    assert only_feed.count() == till_feed.clean_feed(feed).count()
    assert only_feed.columns == sales.SALES_COLUMNS
    missing = sales.load_sales(spark, str(tmp_path))
    assert missing.count() == 0 and missing.columns == sales.SALES_COLUMNS


def test_quality_counts(spark):
    rows = [(1, 1, T0, "2026-02-16", "A", "abc", "0"), (2, 1, T0, "bad", "A", "1", "1"),
            (3, 1, T0, "2026-02-16", None, "-2", "x")]
    empty_exports = spark.createDataFrame([], EXPORTS_SCHEMA)
    empty_books = spark.createDataFrame([], WORKBOOKS_SCHEMA)
    r = sales.quality_counts(feed_df(spark, rows), empty_exports, empty_books).collect()[0]
    assert (r.channel, r.rows, r.bad_date, r.bad_quantity, r.bad_price, r.null_item, r.negative_qty, r.unreadable_files) == (
        "feed", 3, 1, 1, 1, 1, 1, 0)
