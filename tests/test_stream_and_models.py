"""Streaming, incremental, sketch and model jobs against exact or brute-force answers."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F

from paymart import jobs
from paymart.operators.graph import stationary_share
from paymart.plans.model import model_for
from paymart.streaming.landing import land_all


def test_streaming_landing_resumes_with_new_files(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="landed-")
    cols = ["AnoMes", "PAG_PFPJ", "REC_PFPJ", "PAG_REGIAO", "REC_REGIAO", "PAG_IDADE", "REC_IDADE",
            "FORMAINICIACAO", "NATUREZA", "FINALIDADE", "VALOR", "QUANTIDADE"]
    first = spark.createDataFrame([["202301"] + ["x"] * 11, ["202301"] + ["x"] * 11], ", ".join(f"{c} string" for c in cols))
    first.coalesce(1).write.parquet(f"{folder}/part1")
    spec = [("a", "*.parquet")]
    rows1 = land_all(spark, f"{folder}/part1", spec, out, f"{out}/_ckpt").count()
    assert rows1 == 2
    second = spark.createDataFrame([["202302"] + ["y"] * 11], ", ".join(f"{c} string" for c in cols))
    second.coalesce(1).write.mode("append").parquet(f"{folder}/part1")
    rows2 = land_all(spark, f"{folder}/part1", spec, out, f"{out}/_ckpt").count()
    assert rows2 == 3


def test_ticket_quantiles_within_rank_bounds(spark, sf001):
    got = {r["nature"]: r for r in jobs.approx_ticket_quantiles(spark, sf001).collect()}
    silver = model_for(spark, sf001).silver.where((F.col("txn_count") > 0) & F.col("amount").isNotNull())
    pdf = silver.select("nature", (F.col("amount").cast("double") / F.col("txn_count").cast("double")).alias("t")).toPandas()
    assert set(got) == set(pdf["nature"])
    for nature, grp in pdf.groupby("nature"):
        ticks = np.sort(grp["t"].to_numpy())
        n = len(ticks)
        assert got[nature]["rows"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90")):
            value = got[nature][col]
            ranks = np.nonzero(np.isclose(ticks, value, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) > 0, f"{nature} {col} is not one of the tickets"
            exact = math.ceil(qv * n)
            assert min(abs(ranks - exact)) <= 0.01 * n + 1e-9


def test_pattern_count_within_five_percent(spark, sf001):
    star = model_for(spark, sf001).star
    ids = ["payer_party_id", "receiver_party_id", "payer_region_id", "receiver_region_id", "nature_id", "purpose_id", "channel_id"]
    exact = {
        r["period"]: r["n"]
        for r in star.fact.join(star.dim_period, "period_id").groupBy("period").agg(F.count_distinct(*ids).alias("n")).collect()
    }
    for r in jobs.approx_pattern_count(spark, sf001).collect():
        assert r["fact_rows"] == exact[r["period"]]
        assert abs(r["approx_patterns"] - exact[r["period"]]) <= 0.05 * exact[r["period"]]


def _eigen_share(flows: pd.DataFrame, damping: float = 0.85) -> dict:
    nodes = sorted(set(flows["src"]) | set(flows["dst"]))
    idx = {k: i for i, k in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, v in flows.itertuples(index=False):
        w[idx[s], idx[d]] += max(float(v or 0.0), 0.0)
    p = np.array([w[i] / w[i].sum() if w[i].sum() > 0 else np.full(n, 1.0 / n) for i in range(n)])
    g = (1 - damping) / n + damping * p
    vals, vecs = np.linalg.eig(g.T)
    s = np.real(vecs[:, np.argmin(abs(vals - 1))])
    s = s / s.sum()
    return {k: s[idx[k]] for k in nodes}


def test_stationary_share_matches_eigenvector(spark, sf001):
    flows = jobs.regional_flows(spark, sf001).select(
        F.col("payer_region").alias("src"), F.col("receiver_region").alias("dst"), F.col("total_value_brl").cast("double").alias("w")
    ).toPandas()
    want = _eigen_share(flows)
    got = {r["region"]: r["stationary_share"] for r in jobs.region_flow_stationary_share(spark, sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12)


def test_stationary_share_dead_ends_and_odd_weights(spark):
    # Made-up graph: a node without outgoing weight, a null and a negative weight.
    rows = [("A", "B", 3.0), ("A", "C", 1.0), ("B", "C", 2.0), ("C", "A", 1.0), ("D", "A", None), ("B", "E", 1.0), ("E", "B", -4.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    got = {r["node"]: r["s"] for r in stationary_share(edges).collect()}
    want = _eigen_share(pd.DataFrame(rows, columns=["src", "dst", "w"]))
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12)


def test_forecast_matches_least_squares(spark, sf001):
    fc = jobs.volume_forecast(spark, sf001).toPandas()
    star = model_for(spark, sf001).star
    from paymart.plans.star import star_join
    from paymart.functions.periods import is_valid_month, month_index, within

    rows = star_join(star, ["payer_region"], within("period", "202301", "202412") & is_valid_month(F.col("period")))
    series = rows.groupBy("payer_region", "period").agg(F.sum("txn_count").cast("double").alias("y")).withColumn(
        "x", month_index("period")
    ).toPandas()
    for region, grp in series.groupby("payer_region"):
        got = fc[fc["payer_region"] == region].sort_values("horizon")
        assert len(got) == 3
        x, y = grp["x"].to_numpy(dtype=float), grp["y"].to_numpy(dtype=float)
        if len(x) > 1:
            b, a = np.polyfit(x, y, 1)
            for h, val in zip(got["horizon"], got["forecast_transactions"]):
                assert math.isclose(val, a + b * (x.max() + h), rel_tol=1e-6, abs_tol=1e-3)


def test_segment_clusters_assign_nearest_center(spark, sf001):
    from paymart.operators.clustering import cluster_segments
    from paymart.plans.star import star_join
    from paymart.functions.periods import within

    star = model_for(spark, sf001).star
    rows = star_join(star, ["payer_region", "payer_party", "nature", "purpose", "channel"], within("period", "202301", "202412"))
    assigned, model = cluster_segments(rows, ["payer_region", "payer_age_group"], ["nature", "purpose", "channel"], "txn_count", 4, 42)
    centers = np.array(model.clusterCenters())
    pts = assigned.collect()
    for r in pts:
        v = r["features"].toArray()
        d = ((centers - v) ** 2).sum(axis=1)
        assert math.isclose(d[r["cluster"]], d.min(), rel_tol=1e-9, abs_tol=1e-12)
    job = jobs.usage_segment_clusters(spark, sf001).collect()
    segments = rows.select("payer_region", "payer_age_group").distinct().count()
    assert len(job) == segments == len(pts)


def test_streaming_landing_fails_on_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="landed-")
    cols = ["AnoMes", "PAG_PFPJ", "REC_PFPJ", "PAG_REGIAO", "REC_REGIAO", "PAG_IDADE", "REC_IDADE",
            "FORMAINICIACAO", "NATUREZA", "FINALIDADE", "QUANTIDADE"]
    # Made-up delivery that lacks the money column.
    spark.createDataFrame([["202301"] + ["x"] * 10], ", ".join(f"{c} string" for c in cols)).coalesce(1).write.parquet(
        f"{folder}/d"
    )
    with pytest.raises(Exception, match="VALOR"):
        land_all(spark, f"{folder}/d", [("a", "*.parquet")], out, f"{out}/_ckpt")


def test_streaming_totals_resume_without_double_counting(spark):
    from decimal import Decimal

    from paymart.streaming.monthly_trend import run_monthly_trend

    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="totals-")
    cols = ["AnoMes", "PAG_PFPJ", "REC_PFPJ", "PAG_REGIAO", "REC_REGIAO", "PAG_IDADE", "REC_IDADE",
            "FORMAINICIACAO", "NATUREZA", "FINALIDADE", "VALOR", "QUANTIDADE"]
    schema = ", ".join(f"{c} string" for c in cols)

    def row(month, value, count):
        return [month] + ["x"] * 9 + [value, count]

    # Made-up deliveries: a repeated row, an out-of-scope month and an unparsable count.
    spark.createDataFrame([row("202301", "1,50", "2"), row("202301", "1,50", "2"), row("202201", "9,00", "9")], schema).coalesce(
        1
    ).write.parquet(f"{folder}/d")
    first = {r["period"]: (r["total_transactions"], r["total_value_brl"]) for r in run_monthly_trend(
        spark, f"{folder}/d", ["*.parquet"], f"{out}/t", f"{out}/_ckpt").collect()}
    assert first == {"202301": (4, Decimal("3.00"))}
    spark.createDataFrame([row("202301", "2,00", "n/d"), row("202302", "1.000,00", "1")], schema).coalesce(1).write.mode(
        "append"
    ).parquet(f"{folder}/d")
    second = {r["period"]: (r["total_transactions"], r["total_value_brl"]) for r in run_monthly_trend(
        spark, f"{folder}/d", ["*.parquet"], f"{out}/t", f"{out}/_ckpt").collect()}
    assert second == {"202301": (4, Decimal("5.00")), "202302": (1, Decimal("1000.00"))}


def test_segments_may_have_thousands_of_labels(spark):
    from paymart.operators.clustering import cluster_segments

    rows = spark.range(6000).selectExpr("id % 6 AS segment", "concat('label ', id) AS purpose", "1L AS n")
    assigned, _ = cluster_segments(rows, ["segment"], ["purpose"], "n", k=2)
    assert assigned.count() == 6 and all(len(r["features"].toArray()) == 6000 for r in assigned.collect())
