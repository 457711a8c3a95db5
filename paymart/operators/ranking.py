"""Top-k selections with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; nulls count as smallest.

    Ties are broken by ``tiebreak`` ascending so exactly ``min(k, rows)``
    rows come back and reruns agree.  Spark plans this as a per-task top-k
    followed by a single merge, never a full sort.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]
    return df.orderBy(*order).limit(k)


def top_k_with_other(
    df: DataFrame,
    by: Sequence[str],
    category: str,
    measure: str,
    k: int,
    out_category: str,
    out_measure: str,
    other: str = "Other",
) -> DataFrame:
    """Keep the ``k`` largest categories overall and fold the rest into ``other``.

    ``df`` holds one partial sum of ``measure`` per (``by``, ``category``).
    The top categories are chosen on their total over all groups (ties by
    category ascending); every group keeps its full total because folded
    categories are summed under ``other``.
    """
    totals = df.groupBy(category).agg(F.sum(measure).alias("_total"))
    top = top_k(totals, "_total", k, [category]).select(F.col(category).alias("_top"), F.lit(True).alias("_is_top"))
    flagged = df.join(F.broadcast(top), df[category] == F.col("_top"), "left")
    label = F.when(F.col("_is_top"), F.col(category)).otherwise(F.lit(other))
    return flagged.groupBy(*by, label.alias(out_category)).agg(F.sum(measure).alias(out_measure))
