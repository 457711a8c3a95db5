"""Stationary share of a weighted flow graph (damped random walk), on DataFrames.

The walk follows an edge with probability ``damping`` in proportion to its
weight and otherwise jumps to a uniformly chosen node; a node with no
outgoing weight always jumps uniformly.  With ``A = damping * P`` (rows of
nodes without outgoing weight left empty), the stationary vector solves
``s (I - A) = c 1`` for a scalar ``c``, so it is proportional to
``x = 1 (I + A + A^2 + ...)`` -- no node pairs beyond the observed walks
are needed for the jumps.  The series is summed by doubling:
``x <- x + x A^(2^k)`` and ``A^(2^(k+1)) = A^(2^k) A^(2^k)``, each a join
on the shared node and a sum per cell, checkpointed between rounds.  After
``k`` rounds the tail is below ``damping^(2^k)``; 8 rounds leave an error
far under double precision for the default damping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.session import ensure_checkpoint_dir


def normalized_edges(edges: DataFrame) -> DataFrame:
    """Edges (src, dst, weight) to transition probabilities; null or negative weights count 0."""
    w = edges.select(
        F.col("src").cast("string").alias("src"),
        F.col("dst").cast("string").alias("dst"),
        F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("weight"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    w = w.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = F.sum("weight").over(Window.partitionBy("src"))
    return w.withColumn("_out", out).where((F.col("_out") > 0) & (F.col("weight") > 0)).select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").cast("string").alias("node"))
        .union(edges.select(F.col("dst").cast("string").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def _vec_times(x: DataFrame, a: DataFrame) -> DataFrame:
    return x.join(a, x["node"] == a["i"]).groupBy(F.col("j").alias("node")).agg(F.sum(F.col("x") * F.col("v")).alias("_add"))


def _square(a: DataFrame) -> DataFrame:
    left = a.select(F.col("i"), F.col("j").alias("_k"), F.col("v").alias("_v1"))
    right = a.select(F.col("i").alias("_k"), F.col("j"), F.col("v").alias("_v2"))
    return left.join(right, on="_k").groupBy("i", "j").agg(F.sum(F.col("_v1") * F.col("_v2")).alias("v"))


def stationary_share(edges: DataFrame, damping: float = 0.85, rounds: int = 8) -> DataFrame:
    """Stationary share ``s`` per ``node`` of the damped walk over ``edges`` (src, dst, weight)."""
    ensure_checkpoint_dir(edges.sparkSession)
    a = normalized_edges(edges).select(
        F.col("src").alias("i"), F.col("dst").alias("j"), (F.col("p") * F.lit(damping)).alias("v")
    ).checkpoint()
    x = graph_nodes(edges).select("node", F.lit(1.0).alias("x")).checkpoint()
    for r in range(rounds):
        added = _vec_times(x, a)
        x = (
            x.join(added, on="node", how="left")
            .select("node", (F.col("x") + F.coalesce(F.col("_add"), F.lit(0.0))).alias("x"))
            .checkpoint()
        )
        if r + 1 < rounds:
            a = _square(a).checkpoint()
    total = x.agg(F.sum("x").alias("t")).first()["t"]
    if not total:
        return x.select("node", F.lit(None).cast("double").alias("s"))
    return x.select("node", (F.col("x") / F.lit(float(total))).alias("s"))
