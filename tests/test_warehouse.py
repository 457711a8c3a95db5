"""Stored tables while other jobs write them, after a stop, and with a new schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from paymart import jobs
from paymart.config import SOURCE_COLUMNS
from paymart.sources.warehouse import Warehouse
from paymart.streaming.landing import land_all


def test_a_frame_keeps_its_version(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path), prefix="kept_")
    first = w.publish(spark.range(10), "bronze", "t")
    w.publish(spark.range(3), "bronze", "t")
    assert first.count() == 10
    assert Warehouse(spark, str(tmp_path), prefix="kept_").table("bronze", "t").count() == 3


def test_an_unfinished_write_does_not_count(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path), prefix="stop_")
    w.publish(spark.range(10), "silver", "t")
    (tmp_path / "silver/t/99999999999999999999-stopped/_temporary").mkdir(parents=True)
    again = Warehouse(spark, str(tmp_path), prefix="stop_")
    assert again.table("silver", "t").count() == 10
    assert again.publish(spark.range(4), "silver", "t", replace_schema=False).count() == 4


def test_the_catalog_follows_a_new_schema(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path), prefix="schema_")
    w.publish(spark.range(2), "gold", "t")
    w.publish(spark.range(2).selectExpr("id as other", "'x' as more"), "gold", "t")
    assert spark.table("schema_gold.t").columns == ["other", "more"]


def test_jobs_write_the_same_tables_at_once(spark, sf001):
    names = ["bronze_landing", "silver_build", "fact_payments", "dq_row_counts", "end_to_end_refresh", "regional_concentration"]
    with ThreadPoolExecutor(len(names)) as pool:
        counts = list(pool.map(lambda name: getattr(jobs, name)(spark, sf001).count(), names))
    assert all(counts)


def test_a_table_of_many_files_is_streamed(spark, tmp_path):
    rows = spark.range(100).selectExpr(*[f"string(id) as {c}" for c in SOURCE_COLUMNS])
    rows.repartition(4).write.parquet(str(tmp_path / "in/extract.parquet"))
    landed = [land_all(spark, str(tmp_path / "in"), [("a", "extract.parquet")], str(tmp_path / "out"), str(tmp_path / "progress")).count() for _ in range(2)]
    assert landed == [100, 100]
