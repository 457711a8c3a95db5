"""Window operators: group totals, shares, dense ranks and running shares.

All of them are meant to run after aggregation, when each window
partition holds a handful of rows, so the sort inside a partition is cheap
no matter how large the raw input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def partition_total(df: DataFrame, by: Sequence[str], measure: str, out: str) -> DataFrame:
    """Attach the partition's total of ``measure`` to every row."""
    return df.withColumn(out, F.sum(measure).over(Window.partitionBy(*by)))


def share_of_total(part: Column | str, total: Column | str) -> Column:
    """``part / total`` as a double: 0 when the total is 0, null when either is null."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return (
        F.when(p.isNull() | t.isNull(), F.lit(None).cast("double"))
        .when(t == 0, F.lit(0.0))
        .otherwise(p.cast("double") / t.cast("double"))
    )


def dense_rank_desc(df: DataFrame, by: Sequence[str], measure: str, out: str) -> DataFrame:
    """Dense rank, 1 for the largest ``measure`` within ``by``; nulls rank last; ties share."""
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(out, F.dense_rank().over(w))


def top_n_per_group(df: DataFrame, by: Sequence[str], measure: str, n: int, rank_col: str = "_rank") -> DataFrame:
    """Rows whose dense rank within ``by`` is at most ``n``; ties can return more than n.

    Filtering directly on the rank lets Spark plan a group limit before the
    window, so only the leading rows of each group are kept.
    """
    return dense_rank_desc(df, by, measure, rank_col).where(F.col(rank_col) <= n)


def cumulative_share(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    total: str,
    tiebreak: Sequence[str],
    out: str,
) -> DataFrame:
    """Running share from the largest ``measure`` to the smallest.

    The exact running sum (rows frame, ties broken by ``tiebreak`` ascending)
    is divided once by the exact total, so the last row of a group is exactly
    1 unless the total is 0, in which case the share is 0.
    """
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tiebreak])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum(measure).over(w)
    return df.withColumn(out, share_of_total(running, F.col(total)))
