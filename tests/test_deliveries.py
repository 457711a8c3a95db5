"""CSV deliveries, maintained months, snapshots and the report book."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from paymart import jobs
from paymart.config import SOURCE_COLUMNS
from paymart.plans import refresh as R
from paymart.plans.incremental import MaintainedMonths
from paymart.plans.model import PaymentsModel
from paymart.sources.extracts import read_extract, require_columns
from paymart.sources.warehouse import Warehouse
from tests.conftest import data_dir

# Made-up values that a CSV file has to quote or keep as they are.
AWKWARD = ['a,b', 'say "x"', "back\\slash", "line\nbreak", "cr\r\nlf", "  outer  ", "\ttab", "1.234", "'", '"', ""]


def test_csv_fields_land_unchanged(tmp_path, spark):
    head = ",".join(SOURCE_COLUMNS)
    for part in (AWKWARD[:6], AWKWARD[6:]):
        lines = "".join(",".join('"' + v.replace('"', '""') + '"' for v in [value] * 12) + "\n" for value in part)
        (tmp_path / f"part{len(part)}.csv").write_bytes(f"{head}\n{lines}{',' * 11}\n".encode())
    got = [r["VALOR"] for r in read_extract(spark, str(tmp_path), fmt="csv").collect()]
    assert sorted(got, key=str) == sorted([v or None for v in AWKWARD] + [None, None], key=str)


def test_csv_headers_are_checked(tmp_path, spark):
    for name, columns in (("a.csv", SOURCE_COLUMNS), ("b.csv", (*SOURCE_COLUMNS[1:], "OTHER"))):
        (tmp_path / name).write_text(",".join(columns) + "\n" + ",".join("x" * 12) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_extract(spark, str(tmp_path), fmt="csv").collect()
    with pytest.raises(ValueError, match="AnoMes"):
        require_columns(read_extract(spark, str(tmp_path / "b.csv"), fmt="csv"))


@pytest.fixture
def copied(tmp_path):
    """A folder of its own with the smallest tables, whose files may be replaced."""
    folder = tmp_path / "data"
    folder.mkdir()
    for table in ("payment_extract_a", "payment_extract_b", "extract_manifest", "age_band_rules"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), folder / f"{table}.parquet")
    return str(folder)


def _halve(spark, folder: str, tmp_path) -> None:
    """Replace the second extract by half of its rows."""
    half = spark.read.parquet(f"{folder}/payment_extract_b.parquet").where(F.crc32(F.concat_ws("|", *SOURCE_COLUMNS).cast("binary")) % 2 == 0)
    half.toPandas().to_parquet(tmp_path / "half.parquet")
    os.replace(tmp_path / "half.parquet", f"{folder}/payment_extract_b.parquet")


def test_jobs_notice_replaced_input(spark, copied, tmp_path):
    before = {job.__name__: job(spark, copied).count() for job in (jobs.bronze_landing, jobs.streaming_landing, jobs.fact_payments)}
    months = jobs.incremental_month_refresh(spark, copied).agg(F.sum("total_transactions")).first()[0]
    assert jobs.regional_concentration(spark, copied).where("role = 'Pagador'").agg(F.sum("txn_count")).first()[0] == jobs.monthly_trend(spark, copied).agg(F.sum("total_transactions")).first()[0]
    _halve(spark, copied, tmp_path)
    after = {job.__name__: job(spark, copied).count() for job in (jobs.bronze_landing, jobs.streaming_landing, jobs.fact_payments)}
    assert all(after[name] < before[name] for name in before) and after["streaming_landing"] == after["bronze_landing"]
    assert jobs.incremental_month_refresh(spark, copied).agg(F.sum("total_transactions")).first()[0] < months
    assert jobs.regional_concentration(spark, copied).where("role = 'Pagador'").agg(F.sum("txn_count")).first()[0] == jobs.monthly_trend(spark, copied).agg(F.sum("total_transactions")).first()[0]


def test_maintained_months_read_only_new_extracts(spark, tmp_path):
    model = PaymentsModel(spark, data_dir("sf0.001"))
    months = MaintainedMonths(Warehouse(spark, str(tmp_path), prefix="mm_"), model.coded_rules)
    first, second = model.manifest
    months.apply(model.extracts[first.name], first, "1")
    one = months.payments().count()
    # A write that stopped before its log entry doesn't count.
    months._write_months(months.payments().drop("source_extract"), f"{tmp_path}/months/payments/load=stopped")
    assert months.payments().count() == one
    months.apply(model.extracts[second.name], second, "1")
    assert months.applied_versions() == {first.name: "1", second.name: "1"}
    owners = {r["period"]: r["source_extract"] for r in months.payments().select("period", "source_extract").distinct().collect()}
    delivered = {r[0] for r in model.extracts[second.name].select("AnoMes").distinct().collect()}
    assert all((owner == second.name) == (period in delivered) for period, owner in owners.items())
    totals = [df.groupBy("period").agg(F.sum("txn_count"), F.sum("amount")) for df in (months.payments(), months.fact())]
    assert totals[0].exceptAll(totals[1]).isEmpty() and totals[1].exceptAll(totals[0]).isEmpty()
    # Applied again, a month is replaced, not added to; the earlier extract doesn't take later months back.
    count = months.payments().count()
    months.apply(model.extracts[first.name], first, "2")
    assert months.payments().count() == count


def test_a_snapshot_keeps_tables_that_belong_together(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path), prefix="sn_")
    for name in ("one", "two"):
        w.publish(spark.range(5), "gold", name)
    assert w.snapshot("x") is None
    w.save_snapshot("x")
    later = Warehouse(spark, str(tmp_path), prefix="sn_")
    later.publish(spark.range(9), "gold", "one")
    pinned = Warehouse(spark, str(tmp_path), prefix="sn_").snapshot("x")
    assert [pinned.table("gold", name).count() for name in ("one", "two")] == [5, 5]


def test_report_book_holds_the_reports(spark, sf001):
    book = {r["report"]: r for r in jobs.business_report_book(spark, sf001).collect()}
    assert len(book) == 8
    stored = jobs._refresh(spark, sf001).warehouse
    for name, entry in book.items():
        report = getattr(jobs, name)(spark, sf001)
        table = stored.table(R.REPORTS, name)
        assert table.schema.names == report.schema.names and table.exceptAll(report).isEmpty() and entry["rows"] == report.count()
        for total in ("total_transactions", "total_value_brl"):
            assert entry[total] == (report.agg(F.sum(total)).first()[0] if total in report.columns else None)


def test_profiles_are_answered_without_the_table(spark, sf001):
    for job in (jobs.scope_guard, jobs.table_shape, jobs.period_profile, jobs.amount_profile, jobs.dq_period_validity, jobs.dq_null_counts, jobs.dq_negative_counts):
        read = job(spark, sf001).inputFiles()
        assert read and all("payments_profile" in path for path in read), job.__name__
    for job in (jobs.category_review, jobs.approx_ticket_quantiles):
        assert all("/silver/payments/" in path for path in job(spark, sf001).inputFiles()), job.__name__
