"""Approximate aggregates that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: Column | str, quantiles: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, plus the exact row count.

    ``percentile_approx`` keeps a mergeable summary per group, so partial
    summaries combine before the shuffle; every returned value is one of the
    group's values, within ``1 / accuracy`` of the requested rank.
    """
    v = F.col(value) if isinstance(value, str) else value
    q = F.percentile_approx(v, list(quantiles), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(*by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, by: Sequence[str], cols: Sequence[str], out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``cols`` tuples per group, with the exact row count."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.approx_count_distinct(F.struct(*cols), rsd).alias(out),
    )
