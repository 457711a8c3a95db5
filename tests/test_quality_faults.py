"""Every quality check passes on clean tables and catches a seeded fault."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.plans import quality
from paymart.plans.model import model_for
from paymart.plans.star import DIMENSIONS, regional_concentration


@pytest.fixture(scope="module")
def model(spark, sf001):
    return model_for(spark, sf001)


def test_scope_guard_fails_on_out_of_scope_and_empty(spark, model):
    assert quality.scope_guard(quality.measured(model.silver)).first()["passed"] is True
    bad = model.silver.unionByName(model.silver.limit(1).withColumn("period", F.lit("202501")))
    row = quality.scope_guard(quality.measured(bad)).first()
    assert row["passed"] is False
    assert quality.dq_period_validity(quality.measured(bad)).first()["out_of_scope"] == 1
    with pytest.raises(quality.ScopeGuardError):
        quality.check_guard(quality.measured(bad).first().asDict())
    empty = model.silver.limit(0)
    assert quality.scope_guard(quality.measured(empty)).first()["passed"] is False
    with pytest.raises(quality.ScopeGuardError, match="empty"):
        quality.check_guard(quality.measured(empty).first().asDict())


def test_type_contract_catches_changed_and_missing_columns(spark, model):
    ok = quality.dq_type_contract(spark, model.silver.schema).collect()
    assert all(r["passed"] for r in ok)
    broken = model.silver.withColumn("amount", F.col("amount").cast("double")).drop("txn_count")
    rows = {r["column_name"]: r for r in quality.dq_type_contract(spark, broken.schema).collect()}
    assert rows["amount"]["passed"] is False and rows["txn_count"]["passed"] is False
    assert rows["txn_count"]["actual"] is None and rows["period"]["passed"] is True


def test_null_negative_and_measure_counts(spark, model):
    base = quality.dq_null_counts(quality.measured(model.silver)).collect()
    one = model.silver.limit(1)
    seeded = model.silver.unionByName(one.withColumn("amount", F.lit(None).cast("decimal(18,2)"))).unionByName(
        one.withColumn("txn_count", F.lit(-1).cast("bigint"))
    )
    before = {r["column_name"]: r["null_rows"] for r in base}
    after = {r["column_name"]: r["null_rows"] for r in quality.dq_null_counts(quality.measured(seeded)).collect()}
    assert after["amount"] == before["amount"] + 1
    neg_before = quality.dq_negative_counts(quality.measured(model.silver)).first()["negative_txn_count"]
    assert quality.dq_negative_counts(quality.measured(seeded)).first()["negative_txn_count"] == neg_before + 1
    empty = quality.dq_negative_counts(quality.measured(model.silver.limit(0))).first()
    assert empty["negative_amount"] == 0 and empty["negative_txn_count"] == 0


def test_domain_checks_catch_null_and_ascii_hyphen(spark, model):
    party = model.star.dim_party
    assert quality.dq_domain_violations(party).count() == 0
    assert quality.dq_domain_nulls(party).first()["null_age_groups"] == 0
    extra = spark.createDataFrame([(1, "PF", None), (2, "PF", "30-39")], party.schema)
    seeded = party.unionByName(extra)
    assert [r["age_group"] for r in quality.dq_domain_violations(seeded).collect()] == ["30-39"]
    assert quality.dq_domain_nulls(seeded).first()["null_age_groups"] == 1
    groups_before = quality.dq_domain_distribution(party).count()
    assert quality.dq_domain_distribution(seeded).count() == groups_before + 2


def test_null_and_orphan_keys(spark, model):
    star = model.star
    clean = {r["key_column"]: r["orphan_values"] for r in quality.dq_orphan_keys(star.fact, star.dims()).collect()}
    assert set(clean.values()) == {0} and len(clean) == 8
    first = star.fact.limit(1).withColumn("nature_id", F.lit(None).cast("bigint"))
    seeded = star.fact.unionByName(first)
    nulls = {r["key_column"]: r["null_rows"] for r in quality.dq_null_keys(seeded).collect()}
    assert nulls["nature_id"] == 1 and sum(nulls.values()) == 1
    orphans = {r["key_column"]: r["orphan_values"] for r in quality.dq_orphan_keys(seeded, star.dims()).collect()}
    assert orphans["nature_id"] == 1 and sum(orphans.values()) == 1
    # Delete one channel row that many fact rows use.
    gone = star.dim_channel.orderBy("channel").first()["channel_id"]
    dims = dict(star.dims(), dim_channel=star.dim_channel.where(F.col("channel_id") != gone))
    orphans = {r["key_column"]: r["orphan_values"] for r in quality.dq_orphan_keys(star.fact, dims).collect()}
    assert orphans["channel_id"] == 1 and sum(orphans.values()) == 1


def test_duplicate_keys_and_fact_grain(spark, model):
    star = model.star
    assert {r["duplicate_keys"] for r in quality.dq_duplicate_keys(star.dims()).collect()} == {0}
    assert quality.dq_fact_grain(star.fact).first()["duplicate_groups"] == 0
    dims = dict(star.dims(), dim_nature=star.dim_nature.unionByName(star.dim_nature.limit(1)))
    got = {r["table_name"]: r["duplicate_keys"] for r in quality.dq_duplicate_keys(dims).collect()}
    assert got["dim_nature"] == 1 and sum(got.values()) == 1
    assert quality.dq_fact_grain(star.fact.unionByName(star.fact.limit(1))).first()["duplicate_groups"] == 1


def test_share_sums_flag_only_the_damaged_group(spark, model):
    view = regional_concentration(model.star)
    sums = quality.dq_share_sums(view)
    assert quality.dq_share_violations(sums).count() == 0
    target = view.where((F.col("role") == "Pagador") & (F.col("amount") > 0)).orderBy("period", "region").first()
    damaged = view.where(
        ~((F.col("period") == target["period"]) & (F.col("role") == "Pagador") & (F.col("region") == target["region"]))
    )
    bad = quality.dq_share_violations(quality.dq_share_sums(damaged)).collect()
    assert [(r["period"], r["role"]) for r in bad] == [(target["period"], "Pagador")]


def test_row_counts_track_a_deleted_row(spark, model):
    silver = model.silver
    n = silver.count()
    fewer = silver.exceptAll(silver.limit(1))
    got = {r["table_name"]: r["row_count"] for r in quality.dq_row_counts({"payments": fewer}).collect()}
    assert got["payments"] == n - 1


def test_period_coverage_counts_months(spark, model):
    dim = model.star.dim_period
    months = quality.dq_period_coverage(dim).first()["distinct_months"]
    one = dim.orderBy("period").first()["period"]
    assert quality.dq_period_coverage(dim.where(F.col("period") != one)).first()["distinct_months"] == months - 1
