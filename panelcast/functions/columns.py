"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around tickers: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# English three-letter month labels, January first.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c: Column | str) -> Column:
    """Ticker with surrounding white space removed, upper-cased."""
    return F.upper(F.trim(_col(c), F.lit(WHITESPACE)))


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number; NULL for NULL, NaN and infinities."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def is_finite(c: Column | str) -> Column:
    """True only for a non-NULL finite value."""
    c = _col(c)
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def log_price(price: Column | str) -> Column:
    """Natural log of a price; NULL unless the price is a positive finite number."""
    p = finite_or_null(price)
    return F.when(p > 0, F.log(p))


def parse_number(text: Column | str) -> Column:
    """Text to a finite double: surrounding white space removed, junk, NaN and
    infinities become NULL.  Only decimal numbers count: the cast alone would
    also take ``12d`` or ``0x1p3``."""
    t = F.trim(_col(text), F.lit(WHITESPACE))
    return finite_or_null(F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double")))


def parse_iso_date(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` date written with exactly four, two and two digits.

    Anything else (other layouts, impossible dates such as 2017-02-30, headers)
    gives NULL.  The shape is checked first because the date parser accepts
    some shorter forms.
    """
    t = F.trim(_col(text), F.lit(WHITESPACE))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def month_label(date: Column | str) -> Column:
    """English three-letter month label of a date."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.element_at(labels, F.month(_col(date)))


def series_from_filename(name: Column | str, width: int | None = None) -> Column:
    """Ticker of a price file: base name up to its first underscore, or without
    the extension when it has no underscore; optionally cut to ``width``
    characters."""
    n = _col(name)
    stem = F.regexp_replace(n, r"\.[^.]*$", "")
    series = F.when(F.instr(n, "_") > 0, F.substring_index(n, "_", 1)).otherwise(stem)
    if width is not None:
        series = F.substring(series, 1, width)
    return series
