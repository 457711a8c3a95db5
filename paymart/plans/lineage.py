"""Where figures come from: the files behind the fact, each layer's totals, and the effect of other age rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.config import DEFAULT_SCOPE, REPORT_ROLE_PAYER, REPORT_ROLE_RECEIVER, Scope
from paymart.functions.ages import age_band
from paymart.functions.money import parse_count, parse_locale_amount
from paymart.functions.periods import within
from paymart.operators.setops import stack_roles
from paymart.plans import silver as silver_plan
from paymart.plans import star as star_plan
from paymart.plans.star import STAR_ATTRIBUTES, Star, star_join


def _total(amount: Column | str, kind: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)


def fact_sources(landed: Sequence[tuple[str, DataFrame]], rules: silver_plan.Rules, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """For each fact row, by its eight keys, every delivered file that feeds it with its rows and sums.

    ``landed`` has each file's name and landed rows.  Rows are cleaned and keyed
    like the fact's in one scan, so only keys and measures are shuffled, and
    clustered like the fact for storage by month.
    """
    cleaned = [silver_plan.silver_table([df], rules, scope).withColumn("file_name", F.lit(name)) for name, df in landed]
    keyed = star_plan.fact_keys(reduce(DataFrame.unionByName, cleaned), keep=("file_name",))
    return star_plan.dealt_by_month(keyed).groupBy("part", *star_plan.FACT_KEYS, "file_name").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    ).drop("part")


def fact_lineage(sources: DataFrame, star: Star) -> DataFrame:
    """:func:`fact_sources` with the dimension values in place of the keys."""
    described = star_join(Star(fact=sources, **star.dims()), list(STAR_ATTRIBUTES))
    return described.select(*star_plan.ATTRIBUTE_COLUMNS, "file_name", "source_rows", "txn_count", "amount")


def layer_reconciliation(landed: Sequence[DataFrame], cleaned: DataFrame, star: Star, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rows, transactions and value of each month in the landed tables, the cleaned table and the star.

    Months are the raw texts, null included.  Reported sums need a member of
    every dimension, and a fact row whose month is unknown counts for the
    null month, so lost and doubled rows both leave a month ``broken``.
    """
    months = star.fact.groupBy("period_id").agg(F.count(F.lit(1)).alias("rows"))
    layers = {
        "landed": [
            df.groupBy(F.col("AnoMes").alias("period")).agg(
                F.count(F.lit(1)).alias("landed_rows"),
                F.sum(parse_count("QUANTIDADE")).alias("landed_transactions"),
                F.sum(parse_locale_amount("VALOR")).alias("landed_value_brl"),
            )
            for df in landed
        ],
        "cleaned": [
            cleaned.groupBy("period").agg(
                F.count(F.lit(1)).alias("cleaned_rows"),
                F.sum("txn_count").alias("cleaned_transactions"),
                F.sum("amount").alias("cleaned_value_brl"),
            )
        ],
        "fact": [months.join(star.dim_period, "period_id", "left").select("period", F.col("rows").alias("fact_rows"))],
        "reported": [
            star_join(star, list(STAR_ATTRIBUTES)).groupBy("period").agg(
                F.sum("txn_count").alias("reported_transactions"), F.sum("amount").alias("reported_value_brl")
            )
        ],
    }
    parts = [part for layer in layers.values() for part in layer]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    kinds = {"rows": ("landed", "cleaned", "fact"), "transactions": ("landed", "cleaned", "reported"), "value_brl": ("landed", "cleaned", "reported")}
    figures = [
        _total(f"{layer}_{what}", "decimal(28,2)" if what == "value_brl" else "bigint").alias(f"{layer}_{what}")
        for what, names in kinds.items()
        for layer in names
    ]
    in_scope = F.coalesce(within("period", scope.first, scope.last), F.lit(False))
    agree = F.col("landed_rows") == F.col("cleaned_rows")
    for what in ("transactions", "value_brl"):
        agree &= (F.col(f"landed_{what}") == F.col(f"cleaned_{what}")) & (F.col(f"cleaned_{what}") == F.col(f"reported_{what}"))
    unused = (F.col("cleaned_rows") == 0) & (F.col("fact_rows") == 0)
    status = F.when(~in_scope & unused, "out of scope").when(in_scope & agree, "reconciled").otherwise("broken")
    return stacked.groupBy("period").agg(*figures).withColumn("status", status).orderBy("period")


def restated_ages(cleaned: DataFrame, rules: silver_plan.Rules) -> DataFrame:
    """The cleaned rows with their age groups by another set of rules."""
    return cleaned.withColumns({f"{side}_age_group": age_band(f"{side}_age_raw", rules) for side in ("payer", "receiver")})


def age_restatement(coded: Star, restated: Star) -> DataFrame:
    """Totals per month, role and age group in two stars side by side; a group may be in one of them only."""
    sides = {"coded": coded, "restated": restated}
    measures = {"transactions": ("txn_count", "bigint"), "value_brl": ("amount", "decimal(28,2)")}
    roles = {REPORT_ROLE_PAYER: {"age_group": "payer_age_group"}, REPORT_ROLE_RECEIVER: {"age_group": "receiver_age_group"}}
    keys = ("period", "role", "age_group")
    totals = []
    for side, star in sides.items():
        rows = stack_roles(star_join(star, ["payer_party", "receiver_party"]), roles, keep=("period", "txn_count", "amount"))
        totals.append(rows.groupBy(*keys).agg(*[F.sum(source).alias(f"{side}_{name}") for name, (source, _) in measures.items()]))
    both = totals[0].unionByName(totals[1], allowMissingColumns=True)
    columns = [_total(f"{side}_{name}", kind).alias(f"{side}_{name}") for name, (_, kind) in measures.items() for side in sides]
    return both.groupBy(*keys).agg(*columns).orderBy(*keys)
