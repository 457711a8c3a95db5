"""Generic operators and the table store, on rows built here."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from paymart.operators import aggregate as agg
from paymart.operators.joins import anti_join, membership_flag, role_join
from paymart.operators.profile import distinct_values, preview_rows, table_shape
from paymart.operators.setops import stack_roles, union_distinct, union_extracts
from paymart.sources.extracts import read_extract, require_columns
from paymart.sources.warehouse import SchemaMismatchError, Warehouse


def test_union_by_name_keeps_repeats_and_requires_columns(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "k string, v string")
    b = spark.createDataFrame([("x", "1")], "v string, k string")
    assert union_extracts(a, b).count() == 3
    assert union_distinct(a, b).count() == 1
    with pytest.raises(Exception):
        union_extracts(a, b.drop("v")).collect()
    with pytest.raises(ValueError, match="AnoMes"):
        require_columns(a)


def test_stack_roles_one_row_per_role(spark):
    df = spark.createDataFrame([("N", "S", 5)], "pr string, rr string, n int")
    out = stack_roles(df, {"P": {"region": "pr"}, "R": {"region": "rr"}}, keep=("n",)).collect()
    assert sorted((r["role"], r["region"], r["n"]) for r in out) == [("P", "N", 5), ("R", "S", 5)]


def test_grouped_and_conditional_aggregates(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 3), ("b", None, None), ("b", None, 1)], "k string, x int, y int")
    sums = {r["k"]: r["sx"] for r in agg.group_sum(df, ["k"], {"sx": "x"}).collect()}
    assert sums == {"a": 3, "b": None}
    counts = agg.conditional_counts(df, {"x_null": F.col("x").isNull(), "y_pos": F.col("y") > 0}).first()
    assert (counts["x_null"], counts["y_pos"]) == (2, 2)
    assert agg.conditional_counts(df.limit(0), {"any": F.lit(True)}).first()["any"] == 0
    mm = agg.min_max_count(df, "x").first()
    assert (mm["min"], mm["max"], mm["rows"]) == (1, 2, 4)
    assert agg.count_distinct_by(df, "y", alias="d").first()["d"] == 2
    dup = agg.group_count_having(df, ["k"], 2).count()
    assert dup == 2
    re = {r["label"]: r["total"] for r in agg.reaggregate(df, F.when(F.col("k") == "a", "A").otherwise("other"), "label", "x", "total").collect()}
    assert re == {"A": 3, "other": None}


def test_joins(spark):
    fact = spark.createDataFrame([(1, 10, 20), (2, 10, None), (3, 99, 20)], "id int, p int, r int")
    dim = spark.createDataFrame([(10, "ten"), (20, "twenty")], "k int, name string")
    joined = role_join(fact, dim, "k", {"payer": "p", "receiver": "r"}, {"name": "name"}).collect()
    assert [(r["id"], r["payer_name"], r["receiver_name"]) for r in joined] == [(1, "ten", "twenty")]
    orphans = sorted((r["p"] for r in anti_join(fact, "p", dim, "k").collect()), key=lambda v: (v is None, v))
    assert orphans == [99]
    orphans_r = [r["r"] for r in anti_join(fact, "r", dim, "k").collect()]
    assert orphans_r == [None]
    flagged = {r["id"]: r["hit"] for r in membership_flag(fact, "p", dim, "k", "hit").collect()}
    assert flagged == {1: True, 2: True, 3: False}


def test_profiles(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    assert preview_rows(df, 2).count() == 2
    shape = table_shape(df).first()
    assert shape["rows"] == 3 and shape["columns"] == ["k", "v"]
    assert distinct_values(df, ["k", "v"], 20).count() == 2


def test_csv_extract_round_trip_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up extract rows with padded and Brazilian-formatted values.
    rows = [("202301", " sul ", "1.234,56", "2.500"), ("202302", "NORTE", "10,00", "7")]
    df = spark.createDataFrame(rows, "AnoMes string, PAG_REGIAO string, VALOR string, QUANTIDADE string")
    df.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{folder}/x")
    back = read_extract(spark, f"{folder}/x", fmt="csv")
    assert dict(back.dtypes) == {c: "string" for c in df.columns}
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_warehouse_publish_refuses_schema_change(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="t_")
    first = spark.createDataFrame([(1, "a")], "id int, v string")
    assert w.publish(first, "silver", "t", replace_schema=False).count() == 1
    again = spark.createDataFrame([(2, "b"), (3, "c")], "id int, v string")
    assert w.publish(again, "silver", "t", replace_schema=False).count() == 2
    changed = spark.createDataFrame([(2.0, "b")], "id double, v string")
    with pytest.raises(SchemaMismatchError):
        w.publish(changed, "silver", "t", replace_schema=False)
    assert w.table("silver", "t").count() == 2
    assert w.publish(changed, "silver", "t").schema["id"].dataType.simpleString() == "double"
    assert spark.table("t_silver.t").count() == 1


def test_cast_and_project_contracts(spark):
    from paymart.operators.columns import cast_contract, project_contract

    df = spark.createDataFrame([("202301", "12", "x"), ("202302", "abc", "y")], "AnoMes string, QUANTIDADE string, extra string")
    typed = cast_contract(df, {"QUANTIDADE": "bigint"})
    assert [r["QUANTIDADE"] for r in typed.orderBy("AnoMes").collect()] == [12, None]
    out = project_contract(typed, {"period": "AnoMes", "txn_count": "QUANTIDADE"})
    assert out.columns == ["period", "txn_count"]


def test_manifest_driven_csv_extracts(spark, tmp_path):
    from paymart.sources.extracts import read_extracts

    folder = str(tmp_path)
    cols = ["AnoMes", "PAG_PFPJ", "REC_PFPJ", "PAG_REGIAO", "REC_REGIAO", "PAG_IDADE", "REC_IDADE",
            "FORMAINICIACAO", "NATUREZA", "FINALIDADE", "VALOR", "QUANTIDADE"]
    # Made-up manifest and a semicolon-separated delivery.
    manifest = spark.createDataFrame(
        [("a", "payment_extract_a", "a.csv", "202301", "202312", ";", None)],
        "extract_name string, table_name string, file_name string, first_period string, last_period string, delimiter string, landed_at timestamp",
    )
    manifest.write.parquet(f"{folder}/extract_manifest.parquet")
    rows = [["202301", "PF", "PJ", "SUL", "NORTE", "até 19 anos", "Não se aplica", "CHAVE", "P2B", "COMPRA", "1.234,56", "3"]]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).coalesce(1).write.option("header", True).option(
        "sep", ";"
    ).csv(f"{folder}/a.csv")
    got = read_extracts(spark, folder, fmt="csv")["a"].collect()
    assert [list(r) for r in got] == rows


def test_command_line_lists_every_job_and_writes_output(spark, sf001, tmp_path):
    from paymart.__main__ import available_jobs, main

    names = set(available_jobs())
    assert {"monthly_trend", "end_to_end_refresh", "streaming_landing", "dq_fact_grain"} <= names
    out = str(tmp_path / "trend")
    assert main(["monthly_trend", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
