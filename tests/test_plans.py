"""Physical plans: pushed filters, pruned columns, broadcast joins, no Python or cartesian steps."""

from __future__ import annotations

import pytest

from paymart import jobs
from paymart.plans import reports
from paymart.plans import silver as silver_plan
from paymart.plans.model import model_for

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_scan_prunes_and_pushes_the_month_filter(spark, sf001):
    m = model_for(spark, sf001)
    plan = plan_of(silver_plan.silver_table(list(m.extracts.values()), m.coded_rules, m.scope))
    assert "GreaterThanOrEqual(AnoMes,202301)" in plan and "LessThanOrEqual(AnoMes,202412)" in plan
    assert "OBSERVACAO" not in plan
    for word in BANNED:
        assert word not in plan


STAR_REPORTS = [
    "monthly_trend", "payer_age_ranking", "age_pair_ranking", "purpose_mix_by_age", "top_natures_by_region",
    "usage_patterns", "role_comparison", "concentration_report", "regional_flows", "channel_mix",
    "quarterly_totals", "person_type_flows", "interregional_share", "nature_share_by_month",
]


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_star_reports_broadcast_dimensions(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for word in BANNED:
        assert word not in plan


def test_concentration_reads_the_fact_once(spark, sf001):
    from paymart.plans.refresh import build_star
    from paymart.sources.warehouse import Warehouse
    import tempfile

    w = Warehouse(spark, tempfile.mkdtemp(prefix="plan-"), prefix="plan_")
    stored = build_star(w, model_for(spark, sf001).silver)
    stored_plan = plan_of(reports.concentration_report(stored))
    assert stored_plan.count("fact_payments") == 1


def test_top_k_avoids_a_full_sort(spark, sf001):
    plan = plan_of(jobs.usage_patterns(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_stored_fact_is_pruned_by_month(spark, sf001):
    import tempfile

    from paymart.plans.refresh import build_star
    from paymart.sources.warehouse import Warehouse

    w = Warehouse(spark, tempfile.mkdtemp(prefix="prune-"), prefix="prune_")
    stored = build_star(w, model_for(spark, sf001).silver)
    assert stored.fact.columns[0] == "period_id"
    plan = plan_of(reports.purpose_mix_by_age(stored))
    assert "dynamicpruningexpression" in plan.lower()


def test_dimension_beyond_the_threshold_is_not_broadcast(spark, sf001):
    star = model_for(spark, sf001).star
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_of(reports.monthly_trend(star))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
