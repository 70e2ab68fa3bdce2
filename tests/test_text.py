import datetime as dt

from pyspark.sql import functions as F

from tavola.functions.text import fixed, money
from tavola.plans import weekly_report

from .sample_sales import line, lines_df, sample_rows

EXPECTED_EN = "\n".join([
    "=" * 50,
    "  Kitchen — Weekly Sales Report",
    "  Feb 16 - Feb 22, 2026",
    "=" * 50,
    "  Total Revenue................. €1,059.00 (+13.3% WoW)",
    "  Total Items Sold.............. 284",
    "  Avg Daily Revenue............. €151.29",
    "  Top Seller.................... Walnut Ravioli",
    "  Slow Mover.................... Beet Soup",
    "  Rising Star:................. Pear Tart (+35%)",
    "=" * 50,
])


def _stores(spark, lang):
    return spark.createDataFrame([(1, "K-1", "X", "RS", lang, "feed", dt.date(2020, 1, 1), None, 10)],
                                 "store_id bigint, store_code string, city string, country string, lang string, "
                                 "channel string, opened_on date, closed_on date, seats int")


def test_weekly_text_english(spark):
    report = weekly_report.weekly_report(lines_df(spark, sample_rows()), _stores(spark, None), "2026-02-22")
    assert weekly_report.weekly_report_text(report).collect()[0].text == EXPECTED_EN


def test_weekly_text_serbian_and_fallback(spark):
    sr = weekly_report.weekly_report(lines_df(spark, sample_rows()), _stores(spark, "SR"), "2026-02-22")
    text = weekly_report.weekly_report_text(sr).collect()[0]
    assert text.lang == "sr" and "Nedeljni Izveštaj Prodaje" in text.text and "Ukupan Prihod" in text.text
    de = weekly_report.weekly_report(lines_df(spark, sample_rows()), _stores(spark, "de"), "2026-02-22")
    assert weekly_report.weekly_report_text(de).collect()[0].text == EXPECTED_EN


def test_rising_star_sign_follows_its_own_change(spark):
    rows = []
    line(rows, 1, 1, "2026-02-10", "A", 100, 1)
    line(rows, 2, 1, "2026-02-10", "B", 10, 1)
    line(rows, 3, 1, "2026-02-17", "A", 10, 1)
    line(rows, 4, 1, "2026-02-17", "B", 12, 1)
    report = weekly_report.weekly_report(lines_df(spark, rows), _stores(spark, "en"), "2026-02-22")
    text = weekly_report.weekly_report_text(report).collect()[0].text
    assert "B (+20%)" in text and "(-80.0% WoW)" in text


def test_empty_week_has_no_data(spark):
    rows = []
    line(rows, 1, 1, "2025-01-01", "A", 1, 1)
    report = weekly_report.weekly_report(lines_df(spark, rows), _stores(spark, "en"), "2026-02-22").collect()[0]
    assert report.has_data is False and report.top_seller == "N/A"


def test_number_formats_match_python(spark):
    values = [2.675, 0.125, 1234567.125, -0.04, 1.5, 2.5, -1234.55, 35.7142857]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(money(F.col("x")).alias("m"), fixed(F.col("x"), 1).alias("o"), fixed(F.col("x"), 0).alias("z")).collect()
    for v, r in zip(values, got):
        assert (r.m, r.o, r.z) == (f"{v:,.2f}", f"{v:.1f}", f"{v:.0f}")
