"""The full refresh: reruns give identical tables, a stopped run recovers, a failed guard writes no star."""

from __future__ import annotations

import os
import tempfile

import pytest

from paymart.config import Scope
from paymart.plans import quality
from paymart.plans import refresh as R
from paymart.plans.model import PaymentsModel
from paymart.plans.star import DIMENSIONS
from paymart.sources.warehouse import Warehouse
from tests.conftest import data_dir

TABLES = [(R.SILVER, R.SILVER_TABLE), (R.GOLD, "fact_payments")] + [(R.GOLD, d) for d in DIMENSIONS]


@pytest.fixture(scope="module")
def small(spark):
    return PaymentsModel(spark, data_dir("sf0.001"))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run(w: Warehouse, m: PaymentsModel, scope: Scope | None = None):
    return R.refresh(w, m.extracts, m.manifest, m.coded_rules, scope or m.scope)


def test_rerun_and_restart_give_identical_tables(spark, small):
    root = tempfile.mkdtemp(prefix="refresh-")
    w = Warehouse(spark, root, prefix="rf_")
    _run(w, small)
    first = {t: w.table(*t).cache() for t in TABLES}
    for df in first.values():
        df.count()
    _run(w, small)
    for t in TABLES:
        assert _same(first[t], w.table(*t)), t
    # A run stopped after landing and cleaning, then restarted from the top.
    landed = R.land_extracts(w, small.extracts, small.manifest)
    R.publish_silver(w, R.silver_plan.silver_table([w.table(R.BRONZE, x) for x in landed.values()], small.coded_rules))
    _run(w, small)
    for t in TABLES:
        assert _same(first[t], w.table(*t)), t
    report = w.table(R.QUALITY, "report")
    failing = {r["check"] for r in report.where("NOT passed").collect()}
    assert "orphan_keys" not in failing and "duplicate_keys" not in failing and "fact_grain" not in failing


def test_failed_guard_leaves_star_untouched(spark, small):
    root = tempfile.mkdtemp(prefix="guard-")
    w = Warehouse(spark, root, prefix="gd_")
    _run(w, small)
    before = {t: w.table(*t).cache() for t in TABLES if t[0] == R.GOLD}
    for df in before.values():
        df.count()
    stamps = {t: os.path.getmtime(w.path(*t)) for t in before}
    with pytest.raises(quality.ScopeGuardError):
        _run(w, small, Scope(first="209901", last="209912", snapshot="209912"))
    for t, df in before.items():
        assert os.path.getmtime(w.path(*t)) == stamps[t]
        assert _same(df, w.table(*t))


def test_overlap_warning_and_declared_months(spark, small):
    landed = {name: df for name, df in small.extracts.items()}
    repeated = R.months_in_several_extracts(landed)
    assert repeated.columns == ["period", "count"] and repeated.count() > 0
    w = Warehouse(spark, tempfile.mkdtemp(prefix="declared-"), prefix="dc_")
    R.refresh(w, small.extracts, small.manifest, small.coded_rules, small.scope, declared_months_only=True)
    silver = w.table(R.SILVER, R.SILVER_TABLE)
    expected = 0
    for spec in small.manifest:
        df = small.extracts[spec.name]
        expected += R.declared_rows(df, spec).where("AnoMes BETWEEN '202301' AND '202412'").count()
    assert silver.count() == expected


def test_concentration_view_reads_the_stored_fact(spark, small):
    from pyspark.sql import functions as F

    w = Warehouse(spark, tempfile.mkdtemp(prefix="view-"), prefix="vw_")
    result = _run(w, small)
    view = result.concentration_view_name()
    before = spark.table(view).where("role = 'Pagador'").agg(F.sum("txn_count")).first()[0]
    fact = w.table(R.GOLD, "fact_payments")
    kept = fact.where(F.col("txn_count") > 10).select(*fact.columns).cache()
    expected = kept.agg(F.sum("txn_count")).first()[0]
    w.publish(kept, R.GOLD, "fact_payments", partition_by=["period_id"])
    assert spark.table(view).where("role = 'Pagador'").agg(F.sum("txn_count")).first()[0] == before
    R.define_concentration_view(result)
    after = spark.table(view).where("role = 'Pagador'").agg(F.sum("txn_count")).first()[0]
    assert after == expected and after < before
