"""Joins of a fact to its dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def role_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    attrs: Mapping[str, str],
) -> DataFrame:
    """Join one role-playing dimension once per role.

    ``roles`` maps a role prefix to the fact's foreign key for that role,
    ``key`` is the dimension's key and ``attrs`` maps attribute name to the
    output suffix.  Each role's copy of the dimension has its columns
    prefixed by the role so both can sit on one row.
    """
    out = fact
    for prefix, fk in roles.items():
        renamed = dim.select(
            F.col(key).alias(fk),
            *[F.col(a).alias(f"{prefix}_{suffix}") for a, suffix in attrs.items()],
        )
        out = out.join(renamed, on=fk, how="inner")
    return out


def anti_join(left: DataFrame, fk: str, right: DataFrame, pk: str) -> DataFrame:
    """Distinct values of ``left[fk]`` with no match in ``right[pk]``.

    Keys are deduplicated before the join so the anti-join moves one row per
    value, not one per fact row.  A null key never matches, so it is kept.
    """
    keys = left.select(F.col(fk).alias("_k")).distinct()
    return keys.join(right.select(F.col(pk).alias("_k")).distinct(), on="_k", how="left_anti").withColumnRenamed("_k", fk)


def membership_flag(df: DataFrame, col: str, members: DataFrame, member_col: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` telling whether ``df[col]`` is among ``members``.

    Written as a left join to the distinct members (an ``IN (subquery)``
    without the correlated plan); non-members are kept with ``False``.
    """
    m = members.select(F.col(member_col).alias("_member")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(m, df[col] == m["_member"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_member", "_hit")
