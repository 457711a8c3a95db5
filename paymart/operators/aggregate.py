"""Aggregations: grouped sums, one-pass conditional counts, profiles of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def group_sum(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Mapping[str, str],
) -> DataFrame:
    """Sum measures per group; ``measures`` maps output name to input column.

    Sums skip nulls and a group whose values are all null sums to null.
    Spark plans a partial aggregate before the shuffle, so a hot key costs
    one pre-aggregated row per task rather than all of its input rows.
    """
    aggs = [F.sum(src).alias(dst) for dst, src in measures.items()]
    return df.groupBy(*_cols(keys)).agg(*aggs)


def conditional_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Count rows for many predicates in one pass; a null predicate counts 0.

    ``count_if`` returns 0 (never null) on empty input.
    """
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])


def min_max_count(
    df: DataFrame, col: str, keys: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Smallest and largest value of a column and the row count, per group or overall."""
    aggs = [
        F.min(col).alias(f"{prefix}min"),
        F.max(col).alias(f"{prefix}max"),
        F.count(F.lit(1)).alias(f"{prefix}rows"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def count_distinct_by(df: DataFrame, col: str, keys: Sequence[str] = (), alias: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values, globally or per group."""
    agg = F.count_distinct(F.col(col)).alias(alias)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def group_count_having(df: DataFrame, keys: Sequence[str], min_count: int = 2) -> DataFrame:
    """Row count per group, keeping groups with at least ``min_count`` rows.

    Null key values group together, so repeated null keys are found too.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_count)


def reaggregate(df: DataFrame, key_expr: Column, alias: str, measure: str, out: str) -> DataFrame:
    """Aggregate an aggregate again under a computed label."""
    return df.groupBy(key_expr.alias(alias)).agg(F.sum(measure).alias(out))
