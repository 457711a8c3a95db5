"""Comparing deliveries: rows are equal only when every column is, and only what must be compared is moved."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from paymart.config import SILVER_COLUMNS, SOURCE_COLUMNS
from paymart.plans import audit
from paymart.plans.silver import SILVER_SCHEMA

TAGGED = ", ".join(f"{c} string" for c in ("extract", *SOURCE_COLUMNS))


def _row(extract: str, month: str | None, *start: str | None) -> tuple:
    """A made-up delivered row: a month, some values, then a count of 1 and an amount of 2,00."""
    return (extract, month, *start, *["x"] * (9 - len(start)), "2,00", "1")


@pytest.fixture
def tagged(spark):
    rows = [
        _row("a", "202401", "ab", "c"), _row("b", "202401", "a", "bc"),  # run together they look the same
        _row("a", "202401", None), _row("b", "202401", ""), _row("b", "202401", None), _row("b", "202401", None),
        _row("a", "202401", "-", "1:y"), _row("b", "202401", "1:-", "y"),
        _row("a", "202402", "q"), _row("b", "202403", "q"), _row("a", None, "q"), _row("b", None, "q"),
    ]
    return spark.createDataFrame(rows, TAGGED)


@pytest.fixture
def no_small_tables(spark):
    """As with large inputs, Spark sends no table to every task by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_overlap_compares_shared_months_only(tagged, no_small_tables):
    overlap = audit.extract_overlap(tagged, "a", "b")
    assert [tuple(r) for r in overlap.collect()] == [("202401", 3, 5, 2)]
    assert re.search("BroadcastHashJoin.*LeftSemi", _plan(overlap))


def test_repeated_rows_are_moved_as_few_columns(tagged):
    impact = audit.repeated_row_impact(tagged.drop("extract"))
    assert [tuple(r)[:3] for r in impact.collect()] == [("202401", 8, 6), ("202402", 1, 1), ("202403", 1, 1)]
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(impact))
    assert dealt and max(keys.count("#") for keys in dealt) <= 4


def test_revisions_are_not_dealt_by_month(spark, no_small_tables):
    row = {c: "1" for c in SILVER_COLUMNS} | {"amount": Decimal(2), "txn_count": 1}
    rows = [(*(row | {"period": month}).values(), name) for month, name in (("202401", "a"), ("202401", "b"), ("202402", "b"))]
    revisions = audit.delivery_revisions(spark.createDataFrame(rows, f"{SILVER_SCHEMA}, extract string"), "a", "b")
    assert [tuple(r)[:5] for r in revisions.collect()] == [("202401", "unchanged", 1, 1, 1)]
    assert re.search("BroadcastHashJoin.*LeftSemi", _plan(revisions))
