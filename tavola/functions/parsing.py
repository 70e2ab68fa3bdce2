"""Parsing and coercion of raw sales values, as JVM-side column expressions.

The rules are the project's cleaning rules:

* a sales date is ``YYYY-MM-DD`` after trimming spaces, optionally followed by a space or
  ``T`` and a time of day, and must be a real calendar day; the time is dropped;
* a quantity is an optional sign, digits and an optional ``.digits`` fraction, truncated
  toward zero; anything else is 0;
* a unit price uses the same number syntax, rounded to 4 decimals; anything else is 0;
* revenue is quantity times unit price, exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens a CSV reader turns into null: the empty field and the usual "not available" spellings.
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "-nan", "#N/A"]

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z"
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?\z"

PRICE_TYPE = "decimal(18,4)"
REVENUE_TYPE = "decimal(38,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sales_date(raw) -> Column:
    """Text to ``date`` under the sales-date rule; null when the text is not a usable date."""
    t = F.trim(_col(raw))
    return F.when(t.rlike(DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def is_number_text(raw) -> Column:
    """True when the trimmed text is a plain decimal number (null input gives false)."""
    return F.coalesce(F.trim(_col(raw)).rlike(NUMBER_PATTERN), F.lit(False))


def usable_quantity(raw) -> Column:
    """Text to ``bigint``: the integer part of a plain number (truncation toward zero).

    Null when the text is not a number or the number is too large for the type.
    """
    whole = F.regexp_extract(F.trim(_col(raw)), r"^[+-]?\d+", 0)
    return F.when(is_number_text(raw), whole.try_cast("bigint"))


def coerce_quantity(raw) -> Column:
    """The usable quantity in a text, else 0."""
    return F.coalesce(usable_quantity(raw), F.lit(0)).cast("bigint")


def usable_price(raw) -> Column:
    """Text to ``decimal(18,4)``: a plain number rounded half-up to 4 decimals.

    Null when the text is not a number or the number is too large for the type.
    """
    exact = F.trim(_col(raw)).try_cast("decimal(38,12)")
    return F.when(is_number_text(raw), F.round(exact, 4).try_cast(PRICE_TYPE))


def coerce_price(raw) -> Column:
    """The usable price in a text, else 0."""
    return F.coalesce(usable_price(raw), F.lit(0).cast(PRICE_TYPE)).cast(PRICE_TYPE)


def line_revenue(quantity="quantity", unit_price="unit_price") -> Column:
    """Exact ``quantity × unit_price`` as ``decimal(38,4)``."""
    return (_col(quantity).cast("decimal(20,0)") * _col(unit_price)).cast(REVENUE_TYPE)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """An instant truncated to its UTC hour (time-zone independent)."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_hour)) * F.lit(micros_per_hour))


def weekday(date) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(date))


def week_monday(date) -> Column:
    """The Monday starting the calendar week of ``date``."""
    return F.date_sub(_col(date), F.weekday(_col(date)))


def month_start(date) -> Column:
    return F.trunc(_col(date), "month")


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``'YYYY-MM-DD HH:MM:SS'`` read as UTC, whatever the session zone."""
    import datetime as _dt
    moment = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_day_start(date, hours: int = 0) -> Column:
    """The instant ``hours`` after 00:00 UTC of a date column."""
    return F.timestamp_micros((F.unix_date(_col(date)).cast("bigint") * 86_400 + hours * 3_600) * 1_000_000)
