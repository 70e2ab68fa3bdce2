"""Text formatting as column expressions: numbers, dates, padding and localised labels.

Numbers are rendered with ``format_number``, which rounds the exact binary value of a double
half-to-even (2.675 gives 2.67), as Python's ``format`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, for `Mon DD` dates independent of the JVM locale.
MONTHS_EN = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Weekday names, Monday first, per report language.
DAY_NAMES = {
    "en": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    "sr": ["Ponedeljak", "Utorak", "Sreda", "Četvrtak", "Petak", "Subota", "Nedelja"],
}


def money(x: Column) -> Column:
    """``{:,.2f}``: thousands commas, two decimals."""
    return F.format_number(x.cast("double"), 2)


def fixed(x: Column, digits: int) -> Column:
    """``{:.Nf}``: N decimals, no thousands separator."""
    return F.regexp_replace(F.format_number(x.cast("double"), digits), ",", "")


def fixed_2dp(x: Column) -> Column:
    return fixed(x, 2)


def fixed_1dp(x: Column) -> Column:
    return fixed(x, 1)


def signed(x: Column, digits: int) -> Column:
    """A number with ``+`` in front when it is zero or positive."""
    return F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), fixed(x, digits))


def month_day(d: Column) -> Column:
    """``Mon DD`` in English."""
    months = F.array(*[F.lit(m) for m in MONTHS_EN])
    return F.concat(F.element_at(months, F.month(d)), F.lit(" "), F.lpad(F.dayofmonth(d).cast("string"), 2, "0"))


def pad_right(text: Column, width: int, fill: str = " ") -> Column:
    """Left-aligned text padded to ``width`` without ever cutting it (``rpad`` would)."""
    return F.concat(text, F.repeat(F.lit(fill), F.greatest(F.lit(0), F.lit(width) - F.length(text))))


def pad_left(text: Column, width: int, fill: str = " ") -> Column:
    """Right-aligned text padded to ``width`` without ever cutting it."""
    return F.concat(F.repeat(F.lit(fill), F.greatest(F.lit(0), F.lit(width) - F.length(text))), text)


def dotted_label(label: str, width: int = 30) -> str:
    """A label followed by dots up to ``width`` characters (longer labels are kept whole)."""
    return label + "." * max(0, width - len(label))


def store_lang(lang: Column) -> Column:
    """``sr`` when the store's language is Serbian in any case, else ``en``."""
    return F.when(F.lower(lang) == "sr", F.lit("sr")).otherwise(F.lit("en"))


def day_name(dow: Column, lang: Column) -> Column:
    """The weekday's name (0 = Monday) in ``sr`` or English."""
    sr = F.array(*[F.lit(d) for d in DAY_NAMES["sr"]])
    en = F.array(*[F.lit(d) for d in DAY_NAMES["en"]])
    return F.when(F.lower(lang) == "sr", F.element_at(sr, dow + 1)).otherwise(F.element_at(en, dow + 1))


def tag(item: Column) -> Column:
    """A hashtag body: the name with U+0020 spaces removed."""
    return F.replace(item, F.lit(" "), F.lit(""))
