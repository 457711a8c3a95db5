"""Month handling for ``YYYYMM`` periods kept as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def within(col: Column | str, first: str, last: str) -> Column:
    """Inclusive text range test; a null period is outside."""
    return _c(col).between(F.lit(first), F.lit(last))


def period_year(col: Column | str) -> Column:
    """Characters 1-4 read as an integer, null when they do not read as one."""
    return F.substring(_c(col), 1, 4).try_cast("int")


def period_month(col: Column | str) -> Column:
    """Characters 5-6 read as an integer with optional sign, null otherwise."""
    return F.substring(_c(col), 5, 2).try_cast("int")


def period_quarter(col: Column | str) -> Column:
    """Month divided by three, rounded up."""
    return F.ceil(period_month(col) / F.lit(3)).cast("int")


def is_six_digits(col: Column | str) -> Column:
    """True when the period is exactly six ASCII digits."""
    return F.coalesce(_c(col).rlike(r"^[0-9]{6}\z"), F.lit(False))


def is_valid_month(col: Column | str) -> Column:
    """True when the period is a real ``YYYYMM`` month (month 01-12)."""
    return F.coalesce(_c(col).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"), F.lit(False))


def month_before(year: Column, month: Column) -> Column:
    """The ``YYYYMM`` text of the calendar month before; months outside 1 to 12 count on across years."""
    index = year * 12 + month - 2
    text = (F.floor(index / 12) * 100 + F.pmod(index, F.lit(12)) + 1).cast("bigint").cast("string")
    return F.lpad(text, 6, "0")


def month_index(col: Column | str) -> Column:
    """Months since year 0 for a valid period, so calendar neighbours differ by one."""
    c = _c(col)
    return F.when(is_valid_month(c), period_year(c) * 12 + period_month(c) - 1)
