"""Reports that explain the totals: drivers of growth, income and expense classes, regional profiles, a cube.

Like the reports of :mod:`paymart.plans.reports` they join the stored fact to
the dimensions they need and sum before anything is windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.config import AGE_NOT_INFORMED, DEFAULT_SCOPE, Scope
from paymart.functions.periods import within
from paymart.operators.windows import share_of_total
from paymart.plans.reports import scoped_totals
from paymart.plans.star import Star, star_join

#: A purpose that the reference table doesn't list.
UNCLASSIFIED = "UNCLASSIFIED"


def dashboard_cube(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Both totals for every month, payer region, payer age group and nature, with all subtotals.

    A null stands for all values of its column; the values themselves are
    never null.  The fact is read once: it is summed to the finest rows,
    and only those are added up in sixteen ways.
    """
    keys = ["period", "payer_region", "payer_age_group", "nature"]
    finest = scoped_totals(star, ["payer_region", "payer_party", "nature"], keys, scope)
    cube = finest.cube(*keys).agg(
        F.sum("total_transactions").cast("bigint").alias("total_transactions"),
        F.sum("total_value_brl").cast("decimal(38,2)").alias("total_value_brl"),
    )
    return cube.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def growth_drivers(star: Star, before: int = 2023, after: int = 2024, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How much each value of seven attributes adds to the change between two years.

    Every fact row is stacked once per attribute and summed before the
    shuffle.  The contributions of one attribute's values add up to 1; they
    are null when nothing changed overall.
    """
    attributes = ["payer_region", "receiver_region", "payer_age_group", "receiver_age_group", "nature", "purpose", "channel"]
    rows = star_join(star, ["payer_region", "receiver_region", "payer_party", "receiver_party", "nature", "purpose", "channel"], within("period", scope.first, scope.last))
    stacked = rows.select("year", "txn_count", "amount", F.inline(F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).alias("value")) for a in attributes])))

    def total(measure: str, year: int, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col(measure))), F.lit(0)).cast(kind)

    sums = stacked.groupBy("dimension", "value").agg(
        *[total("txn_count", y, "bigint").alias(f"transactions_{y}") for y in (before, after)],
        *[total("amount", y, "decimal(28,2)").alias(f"value_{y}") for y in (before, after)],
    )

    def contribution(measure: str) -> Column:
        change = F.col(f"{measure}_{after}") - F.col(f"{measure}_{before}")
        overall = F.sum(change).over(Window.partitionBy("dimension"))
        return F.when(overall != 0, change.cast("double") / overall.cast("double"))

    return sums.select("*", contribution("transactions").alias("transaction_contribution"), contribution("value").alias("value_contribution")).orderBy("dimension", "value")


def usage_by_income_band(star: Star, incomes: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Transactions, value and transactions per inhabitant by year and prevailing income band.

    ``incomes`` has one row per region, age_group and year, with income_band
    and inhabitants.  A payer's band is that of their region, age group and
    year; companies and unlisted groups are ``Not informed``.  Inhabitants are
    added once per row of ``incomes``, also where nobody paid.
    """
    listed = incomes.where(F.col("year").between(int(scope.first[:4]), int(scope.last[:4])))
    listed = listed.select(F.col("region").alias("payer_region"), F.col("age_group").alias("payer_age_group"), F.col("year").cast("int").alias("year"), "income_band", "inhabitants")
    keys = ["payer_region", "payer_age_group", "year"]
    used = scoped_totals(star, ["payer_region", "payer_party"], keys, scope).join(listed.drop("inhabitants"), keys, "left")
    used = used.select("year", F.coalesce("income_band", F.lit(AGE_NOT_INFORMED)).alias("income_band"), "total_transactions", "total_value_brl")
    both = used.unionByName(listed.select("year", "income_band", "inhabitants"), allowMissingColumns=True)
    none = F.lit(0)
    sums = both.groupBy("year", "income_band").agg(
        F.sum("inhabitants").cast("bigint").alias("inhabitants"),
        F.coalesce(F.sum("total_transactions"), none).cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("total_value_brl"), none).cast("decimal(28,2)").alias("total_value_brl"),
    )
    each = F.when(F.col("inhabitants") != 0, F.col("total_transactions") / F.col("inhabitants"))
    return sums.withColumn("transactions_per_inhabitant", each.cast("double")).orderBy("year", "income_band")


def essential_spending_share(star: Star, classes: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each expense class's share of a month's transactions and value.

    ``classes`` gives purposes their expense_class; other purposes are
    ``UNCLASSIFIED`` and count in the month's totals too.
    """
    by_purpose = scoped_totals(star, ["purpose"], ["period", "purpose"], scope).join(classes.select("purpose", "expense_class"), "purpose", "left")
    sums = by_purpose.groupBy("period", F.coalesce("expense_class", F.lit(UNCLASSIFIED)).alias("expense_class")).agg(
        F.sum("total_transactions").cast("bigint").alias("total_transactions"), F.sum("total_value_brl").cast("decimal(28,2)").alias("total_value_brl")
    )
    month = Window.partitionBy("period")
    return sums.select(
        "*",
        share_of_total("total_transactions", F.sum("total_transactions").over(month)).alias("transaction_share"),
        share_of_total("total_value_brl", F.sum("total_value_brl").over(month)).alias("value_share"),
    ).orderBy("period", "expense_class")


def regional_purpose_profile(star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each purpose's share of a payer region's transactions, against its share in the whole country.

    A specialization of 2 means twice as common there as in the country.
    """
    sums = scoped_totals(star, ["payer_region", "purpose"], ["payer_region", "purpose"], scope, {"total_transactions": "txn_count"})

    def over(*keys: str) -> Column:
        return F.sum("total_transactions").over(Window.partitionBy(*keys))

    def quotient(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, part.cast("double") / whole.cast("double"))

    # All windows see one row per region and purpose, however large the fact is.
    shares = sums.select(
        "payer_region",
        "purpose",
        "total_transactions",
        quotient(F.col("total_transactions"), over("payer_region")).alias("region_share"),
        quotient(over("purpose"), over()).alias("national_share"),
    )
    return shares.withColumn("specialization", quotient(F.col("region_share"), F.col("national_share"))).orderBy("payer_region", "purpose")
