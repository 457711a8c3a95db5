"""Label cleaning: outer-space trimming and category standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.config import ADMIN_LABELS, NOT_INFORMED


def trim_spaces(col: Column | str) -> Column:
    """Cast to string and remove outer U+0020 spaces; tabs and no-break spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c.cast("string"))


def upper_label(col: Column | str) -> Column:
    """A label without outer spaces, in upper case; an empty one is null."""
    return F.nullif(F.upper(trim_spaces(col)), F.lit(""))


def known_label(cleaned: Column | str, admin_labels: dict[str, str] | None = None, missing: str = NOT_INFORMED) -> Column:
    """A label of :func:`upper_label` with its sentinel in place of an administrative phrase or null."""
    labels = ADMIN_LABELS if admin_labels is None else admin_labels
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    sentinels = F.create_map(*[F.lit(text) for pair in labels.items() for text in pair])
    return F.coalesce(F.try_element_at(sentinels, c) if labels else c, c, F.lit(missing))


def normalize_category(
    col: Column | str,
    admin_labels: dict[str, str] | None = None,
    missing: str = NOT_INFORMED,
) -> Column:
    """Standardise a category label.

    Outer spaces are removed and every letter is upper-cased, accented ones
    too.  A null or empty result becomes ``missing``; the administrative
    phrases of ``admin_labels`` (matched by exact code points after
    upper-casing, accented or plain) become their English sentinels; any
    other value stays upper-cased, so a half-accented spelling is kept as is.
    """
    return known_label(upper_label(col), admin_labels, missing)
