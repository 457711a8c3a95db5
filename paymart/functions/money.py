"""Parsing of money and count texts delivered in Brazilian number format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace removed from money and count texts: space, tab, LF, CR, VT, FF (not U+00A0).
_WHITESPACE_CHARS = " \t\n\r\x0b\f"

# A plain decimal number: optional sign, digits and at most one decimal point.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# A count: optional sign and digits, optionally followed by '.' and more digits.
_COUNT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def amount_text(col: Column | str, group_sep: str = ".", decimal_sep: str = ",") -> Column:
    """A money text without ASCII whitespace and group separators, its decimal separator a point."""
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    # Money texts are short: looking for one character after the other is faster than a character map.
    for char in group_sep + _WHITESPACE_CHARS:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text if decimal_sep == "." else F.replace(text, F.lit(decimal_sep), F.lit("."))


def plain_decimal(text: Column | str, decimal_type: str = "decimal(18,2)") -> Column:
    """The decimal that a text of :func:`amount_text` holds, or null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(decimal_type))


def parse_locale_amount(
    col: Column | str,
    group_sep: str = ".",
    decimal_sep: str = ",",
    decimal_type: str = "decimal(18,2)",
) -> Column:
    """Parse a money text such as ``1.234,56`` into a decimal.

    Outer spaces, every group separator and ASCII whitespace are removed and
    the decimal separator becomes a point.  What is left must be a plain
    decimal number; it is rounded half away from zero to the type's scale.
    Anything else, or a value too wide for the type, gives null instead of
    failing the job, so bad texts can be counted and quarantined.
    """
    return plain_decimal(amount_text(col, group_sep, decimal_sep), decimal_type)


def parse_count(col: Column | str) -> Column:
    """Parse a transaction count text into a long.

    Outer whitespace is removed; an optional sign and digits give that
    integer, and a trailing ``.`` plus digits is dropped (``123.0`` is 123).
    Negative values are kept.  Other texts and values outside the 64-bit
    range give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.btrim(c.cast("string"), F.lit(_WHITESPACE_CHARS))
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_COUNT_TEXT), whole.try_cast("bigint"))
