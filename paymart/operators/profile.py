"""Quick profiles of a table: previews, shape, distinct values, ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows; which rows is left open, so no sort is paid for."""
    return df.limit(n)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the ordered column names."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.array(*[F.lit(c) for c in df.columns]).alias("columns")
    )


def distinct_values(df: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    """Up to ``n`` distinct value tuples of ``cols``; which ones is left open."""
    return df.select(*cols).distinct().limit(n)
