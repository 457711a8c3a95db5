"""Reconciliation finds lost and doubled rows; the catalog and the restated star are kept with their tables."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from paymart import jobs
from paymart.plans import refresh as R
from paymart.plans.catalog import column_catalog
from paymart.plans.lineage import layer_reconciliation


def test_reconciliation_finds_broken_months(spark, sf001):
    r = jobs._refresh(spark, sf001)
    landed, cleaned, star = list(r.landed_tables().values()), r.silver(), r.star()

    def broken(cleaned=cleaned, star=star):
        return {row["period"] for row in layer_reconciliation(landed, cleaned, star).where("status = 'broken'").collect()}

    month = star.dim_period.where("period = '202403'")
    assert broken() == set()
    assert broken(cleaned=cleaned.where("period <> '202403'")) == {"202403"}
    assert broken(star=replace(star, dim_period=star.dim_period.unionAll(month))) == {"202403"}
    # Without its month, the fact's rows belong to no month in scope.
    assert broken(star=replace(star, dim_period=star.dim_period.where("period <> '202403'"))) == {"202403", None}
    lost = star.dim_nature.orderBy("nature").limit(1)
    assert broken(star=replace(star, dim_nature=star.dim_nature.join(lost, "nature_id", "left_anti")))


def test_catalog_of_odd_columns(spark):
    rows = [("b", Decimal("-10.00"), 9, 1), ("B", Decimal("9.50"), 10, 2), ("", None, None, 2), (None, Decimal("100.00"), 9, None)]
    odd = spark.createDataFrame(rows, "text string, `a.b` decimal(18,2), number bigint, some_id bigint")
    tables = {"odd": odd, "empty": odd.where("false")}
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in column_catalog(tables, {"odd": "v1", "empty": "v2"}).collect()}
    assert got["odd", "text"] == ("string", 4, 1, 3, "", "b", "v1")
    assert got["odd", "a.b"] == ("decimal(18,2)", 4, 1, 3, "-10.00", "100.00", "v1")
    assert got["odd", "number"] == ("bigint", 4, 1, 2, "9", "10", "v1")
    assert got["odd", "some_id"] == ("bigint", 4, 1, 2, None, None, "v1")
    assert {got["empty", c] for c in ("text",)} == {("string", 0, 0, 0, None, None, "v2")} and len(got) == 8


def test_catalog_describes_the_stored_versions(spark, sf001):
    r = jobs._refresh(spark, sf001)
    assert all("/column_catalog/" in path for path in jobs.data_catalog(spark, sf001).inputFiles())
    versions = {row["table_name"]: row["version"] for row in r.catalog().select("table_name", "version").distinct().collect()}
    assert len(versions) == 10
    assert versions["fact_payments"] == r.warehouse.path(R.GOLD, "fact_payments").rsplit("/", 1)[-1]


def test_restated_ages_leave_the_published_star_alone(spark, sf001):
    r = jobs._refresh(spark, sf001)
    before = r.warehouse.path(R.GOLD, "fact_payments")
    rows = jobs.age_rule_restatement(spark, sf001)
    assert jobs._refresh(spark, sf001).warehouse.path(R.GOLD, "fact_payments") == before
    changed = rows.where("coded_transactions <> restated_transactions").select("age_group").distinct()
    assert {row[0] for row in changed.collect()} == {"60+", "Not informed"}
    totals = rows.groupBy("period", "role").agg(*[F.sum(c).alias(c) for c in rows.columns[3:]])
    assert totals.where("coded_transactions <> restated_transactions OR coded_value_brl <> restated_value_brl").isEmpty()


def test_catalog_compares_numbers_in_their_own_type(spark):
    numbers = spark.createDataFrame([(1.002, 7), (1.001, 8), (1e40, 9)], "ratio double, count int")
    got = {r["column_name"]: (r["data_type"], r["min_value"], r["max_value"]) for r in column_catalog({"t": numbers}, {"t": "v"}).collect()}
    assert got == {"ratio": ("double", "1.001", "1.0E40"), "count": ("int", "7", "9")}
