"""Star schema: six hash-keyed dimensions, one additive fact, regional concentration.

Keys are computed from attribute values with one shared expression per
dimension, so the fact needs no lookup join to find its keys and a key
never depends on build order or partitioning.  All six dimensions come
from one scan of the cleaned rows (their member tuples stacked and
deduplicated together) and the fact from one more, grouped on its hashed
keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.config import NOT_INFORMED, ROLE_PAYER, ROLE_RECEIVER
from paymart.functions.keys import null_default, surrogate_key
from paymart.functions.periods import period_month, period_quarter, period_year
from paymart.operators.setops import stack_roles
from paymart.operators.windows import cumulative_share, dense_rank_desc, share_of_total

# Attribute columns of the cleaned table that the star's dimensions describe.
ATTRIBUTE_COLUMNS = (
    "period",
    "payer_type",
    "payer_age_group",
    "receiver_type",
    "receiver_age_group",
    "payer_region",
    "receiver_region",
    "nature",
    "purpose",
    "channel",
)

FACT_KEYS = (
    "period_id",
    "payer_party_id",
    "receiver_party_id",
    "payer_region_id",
    "receiver_region_id",
    "nature_id",
    "purpose_id",
    "channel_id",
)

# Columns of the fact, in table order.
FACT_COLUMNS = FACT_KEYS + ("txn_count", "amount")

# Dimension table name, key column and the fact foreign keys checked against it.
DIMENSIONS = {
    "dim_period": ("period_id", ("period_id",)),
    "dim_party": ("party_id", ("payer_party_id", "receiver_party_id")),
    "dim_region": ("region_id", ("payer_region_id", "receiver_region_id")),
    "dim_nature": ("nature_id", ("nature_id",)),
    "dim_purpose": ("purpose_id", ("purpose_id",)),
    "dim_channel": ("channel_id", ("channel_id",)),
}

# Parts that each month's key tuples are dealt into; a large month becomes so many files.
MONTH_PARTS = 64

# Largest amount a fact row may hold: decimal(18,2).
_FACT_AMOUNT_LIMIT = Decimal("10000000000000000")


def period_key(period: Column | str) -> Column:
    return surrogate_key(null_default(period))


def party_key(party_type: Column | str, age_group: Column | str) -> Column:
    """Party key of (person type with null read as the sentinel, age group)."""
    return surrogate_key(null_default(party_type), null_default(age_group))


def region_key(role: Column | str, region: Column | str) -> Column:
    """Region key of (role, region): a region has one key per role."""
    return surrogate_key(null_default(role), null_default(region))


def value_key(value: Column | str) -> Column:
    return surrogate_key(null_default(value))


def dimension_members(silver: DataFrame, payer_role: str = ROLE_PAYER, receiver_role: str = ROLE_RECEIVER) -> DataFrame:
    """Distinct member tuples ``(dim, a, b)`` of all six dimensions, in one scan and one shuffle.

    Each cleaned row contributes one tuple per dimension and role; the
    distinct is partially aggregated per task, so only a few rows per member
    ever cross the network however many rows share a hot value.
    """

    def member(dim: str, a: Column, b: Column | None = None):
        second = b if b is not None else F.lit(None)
        return F.struct(F.lit(dim).alias("dim"), a.cast("string").alias("a"), second.cast("string").alias("b"))

    c = F.col
    members = [
        member("dim_period", c("period")),
        member("dim_party", c("payer_type"), c("payer_age_group")),
        member("dim_party", c("receiver_type"), c("receiver_age_group")),
        member("dim_region", F.lit(payer_role), c("payer_region")),
        member("dim_region", F.lit(receiver_role), c("receiver_region")),
        member("dim_nature", c("nature")),
        member("dim_purpose", c("purpose")),
        member("dim_channel", c("channel")),
    ]
    return silver.select(F.inline(F.array(*members))).distinct()


def _of(members: DataFrame, dim: str) -> DataFrame:
    return members.where(F.col("dim") == F.lit(dim))


def dim_period(members: DataFrame) -> DataFrame:
    """One row per observed month with year, month and quarter; no gaps filled."""
    periods = _of(members, "dim_period").select(F.col("a").alias("period"))
    return periods.select(
        period_key("period").alias("period_id"),
        "period",
        period_year("period").alias("year"),
        period_month("period").alias("month"),
        period_quarter("period").alias("quarter"),
    )


def dim_party(members: DataFrame) -> DataFrame:
    """Distinct (person type, age group) seen as payer or receiver; types stay raw, but the literal that stands for null is read as null."""
    pairs = _of(members, "dim_party").select(F.nullif(F.col("a"), F.lit(NOT_INFORMED)).alias("party_type"), F.col("b").alias("age_group")).distinct()
    return pairs.select(party_key("party_type", "age_group").alias("party_id"), "party_type", "age_group")


def dim_region(members: DataFrame) -> DataFrame:
    """Distinct (role, region); the role is part of the row and of the key."""
    pairs = _of(members, "dim_region").select(F.col("a").alias("role"), F.col("b").alias("region"))
    return pairs.select(region_key("role", "region").alias("region_id"), "role", "region")


def dim_values(members: DataFrame, col: str) -> DataFrame:
    """Distinct values of one cleaned category column with their keys."""
    values = _of(members, f"dim_{col}").select(F.col("a").alias(col))
    return values.select(value_key(col).alias(f"{col}_id"), col)


def build_dimensions(members: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions from their member tuples."""
    return {
        "dim_period": dim_period(members),
        "dim_party": dim_party(members),
        "dim_region": dim_region(members),
        "dim_nature": dim_values(members, "nature"),
        "dim_purpose": dim_values(members, "purpose"),
        "dim_channel": dim_values(members, "channel"),
    }


def fact_keys(
    rows: DataFrame, payer_role: str = ROLE_PAYER, receiver_role: str = ROLE_RECEIVER, keep: Sequence[str] = ()
) -> DataFrame:
    """The eight foreign keys of each row, by hashing, plus both measures and the columns of ``keep``."""
    return rows.select(
        *keep,
        period_key("period").alias("period_id"),
        party_key("payer_type", "payer_age_group").alias("payer_party_id"),
        party_key("receiver_type", "receiver_age_group").alias("receiver_party_id"),
        region_key(F.lit(payer_role), "payer_region").alias("payer_region_id"),
        region_key(F.lit(receiver_role), "receiver_region").alias("receiver_region_id"),
        value_key("nature").alias("nature_id"),
        value_key("purpose").alias("purpose_id"),
        value_key("channel").alias("channel_id"),
        "txn_count",
        "amount",
    )


def fact_rollup(keyed: DataFrame, extra_keys=()) -> DataFrame:
    """Sum both measures per key tuple; an amount beyond decimal(18,2) fails the job."""
    total = F.sum("amount")
    amount = F.when(
        F.abs(total) >= F.lit(_FACT_AMOUNT_LIMIT),
        F.raise_error(F.lit("fact amount exceeds decimal(18,2)")),
    ).otherwise(total.cast("decimal(18,2)"))
    return keyed.groupBy(*FACT_KEYS, *extra_keys).agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"), amount.cast("decimal(18,2)").alias("amount")
    )


def fact_payments(
    rows: DataFrame, payer_role: str = ROLE_PAYER, receiver_role: str = ROLE_RECEIVER, keep: Sequence[str] = ()
) -> DataFrame:
    """The additive fact at the grain of its eight keys.

    Keys are hashed from the cleaned attributes in the same scan, so the
    shuffle carries eight longs and two measures per pre-aggregated row,
    and no dimension lookup is needed.  ``keep`` names columns that the
    keys determine and that are carried along, such as the period text for
    month-partitioned storage.
    """
    return fact_rollup(fact_keys(rows, payer_role, receiver_role, keep), keep)


def dealt_by_month(keyed: DataFrame) -> DataFrame:
    """Keyed rows dealt by month and ``part``, a share of the month's key tuples.

    Grouped by the keys and ``part``, and then stored by month, they are
    shuffled once.  Nearly every row has a key tuple of its own, so grouping
    before the shuffle would save nothing, and spill where a task reads many rows.
    """
    return keyed.withColumn("part", F.pmod(F.hash(*FACT_KEYS), F.lit(MONTH_PARTS))).repartition("period_id", "part")


def monthly_fact(rows: DataFrame) -> DataFrame:
    """:func:`fact_payments`, clustered for storage by month."""
    return fact_rollup(dealt_by_month(fact_keys(rows)), ["part"]).drop("part")


@dataclass
class Star:
    """A fact and its six dimensions, from memory or from stored tables."""

    fact: DataFrame
    dim_period: DataFrame
    dim_party: DataFrame
    dim_region: DataFrame
    dim_nature: DataFrame
    dim_purpose: DataFrame
    dim_channel: DataFrame

    def dims(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSIONS}


# Star attributes a report can ask for: dimension, fact key, {dimension column: output column}.
STAR_ATTRIBUTES = {
    "period": ("dim_period", "period_id", {"period": "period", "year": "year", "month": "month", "quarter": "quarter"}),
    "payer_party": ("dim_party", "payer_party_id", {"party_type": "payer_type", "age_group": "payer_age_group"}),
    "receiver_party": ("dim_party", "receiver_party_id", {"party_type": "receiver_type", "age_group": "receiver_age_group"}),
    "payer_region": ("dim_region", "payer_region_id", {"region": "payer_region"}),
    "receiver_region": ("dim_region", "receiver_region_id", {"region": "receiver_region"}),
    "nature": ("dim_nature", "nature_id", {"nature": "nature"}),
    "purpose": ("dim_purpose", "purpose_id", {"purpose": "purpose"}),
    "channel": ("dim_channel", "channel_id", {"channel": "channel"}),
}


def star_join(star: Star, attrs, period_filter: Column | None = None) -> DataFrame:
    """Inner-join the fact to the dimensions of ``attrs``; orphan fact rows drop out.

    The period dimension is always joined, filtered first by
    ``period_filter`` (written over its columns), so the filter prunes fact
    rows inside the same scan stage.  Spark broadcasts dimensions whose bytes
    are within its threshold.
    """
    wanted = ["period"] + [a for a in attrs if a != "period"]
    out = star.fact
    for attr in wanted:
        dim_name, fk, columns = STAR_ATTRIBUTES[attr]
        key = DIMENSIONS[dim_name][0]
        dim = getattr(star, dim_name)
        if attr == "period" and period_filter is not None:
            dim = dim.where(period_filter)
        side = dim.select(F.col(key).alias(fk), *[F.col(src).alias(dst) for src, dst in columns.items()])
        out = out.join(side, on=fk, how="inner")
    return out


def regional_concentration(star: Star, payer_role: str = ROLE_PAYER, receiver_role: str = ROLE_RECEIVER) -> DataFrame:
    """Regional totals, national totals, shares, dense ranks and running shares.

    Each fact row counts once per role with that role's region.  Roles are
    stacked in one scan, summed per (period, role, region) with a partial
    aggregate, and only then windowed per (period, role), so the windows see
    a handful of rows per group whatever the input size.
    """
    joined = star_join(star, ["payer_region", "receiver_region"])
    stacked = stack_roles(
        joined,
        {payer_role: {"region": "payer_region"}, receiver_role: {"region": "receiver_region"}},
        keep=("period", "txn_count", "amount"),
    )
    regional = stacked.groupBy("period", "role", "region").agg(
        F.sum("amount").alias("amount"), F.sum("txn_count").alias("txn_count")
    )
    by = ["period", "role"]
    w = Window.partitionBy(*by)
    out = regional.withColumns(
        {
            "national_amount": F.sum("amount").over(w),
            "national_txn_count": F.sum("txn_count").over(w),
        }
    )
    out = out.withColumns(
        {
            "value_share": share_of_total("amount", "national_amount"),
            "transaction_share": share_of_total("txn_count", "national_txn_count"),
        }
    )
    out = dense_rank_desc(out, by, "amount", "value_rank")
    out = dense_rank_desc(out, by, "txn_count", "transaction_rank")
    out = cumulative_share(out, by, "amount", "national_amount", ["region"], "cumulative_value_share")
    out = cumulative_share(out, by, "txn_count", "national_txn_count", ["region"], "cumulative_transaction_share")
    return out.select(
        "period",
        "role",
        "region",
        F.col("amount").cast("decimal(28,2)").alias("amount"),
        F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("national_amount").cast("decimal(38,2)").alias("national_amount"),
        F.col("national_txn_count").cast("bigint").alias("national_txn_count"),
        "value_share",
        "transaction_share",
        "value_rank",
        "transaction_rank",
        "cumulative_value_share",
        "cumulative_transaction_share",
    )
