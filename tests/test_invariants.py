"""Invariants across layers: totals agree, folding keeps totals, keys ignore partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from paymart import jobs
from paymart.plans import reports
from paymart.plans import star as star_plan
from paymart.plans.model import model_for
from paymart.plans.star import regional_concentration, star_join


def _totals(df, count="txn_count", amount="amount"):
    r = df.agg(F.sum(count).alias("c"), F.sum(amount).alias("a")).first()
    return r["c"], r["a"]


def test_totals_agree_across_layers(spark, sf001):
    m = model_for(spark, sf001)
    silver = _totals(m.silver)
    assert _totals(m.star.fact) == silver
    assert _totals(jobs.monthly_trend(spark, sf001), "total_transactions", "total_value_brl") == silver
    view = regional_concentration(m.star)
    for role in ("Pagador", "Recebedor"):
        assert _totals(view.where(F.col("role") == role)) == silver


def test_folding_small_purposes_keeps_each_age_total(spark, sf001):
    m = model_for(spark, sf001)
    snapshot = star_join(m.star, ["payer_party"], F.col("period") == "202412")
    want = {r["payer_age_group"]: r["t"] for r in snapshot.groupBy("payer_age_group").agg(F.sum("txn_count").alias("t")).collect()}
    got = {}
    for r in reports.purpose_mix_by_age(m.star).collect():
        got[r["payer_age_group"]] = got.get(r["payer_age_group"], 0) + r["total_transactions"]
    assert got == want


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    silver = model_for(spark, sf001).silver
    one = star_plan.fact_payments(silver.coalesce(1))
    many = star_plan.fact_payments(silver.repartition(13, "purpose"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    d1 = star_plan.build_dimensions(star_plan.dimension_members(silver.coalesce(1)))
    d2 = star_plan.build_dimensions(star_plan.dimension_members(silver.repartition(7)))
    for name in d1:
        assert d1[name].exceptAll(d2[name]).count() == 0 and d2[name].exceptAll(d1[name]).count() == 0
