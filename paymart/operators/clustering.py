"""Clustering of segments by their mix over categorical attributes (Spark ML k-means)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@F.udf(returnType=VectorUDT())
def _sparse(size, entries):
    """One segment's features as a sparse vector."""
    return SparseVector(size, {e["at"]: e["share"] for e in entries})


def mix_features(rows: DataFrame, segment: Sequence[str], attributes: Sequence[str], weight: str) -> tuple[DataFrame, list[str]]:
    """Share of each segment's ``weight`` per value of each attribute, as a sparse vector ``features``.

    Each attribute's shares sum to one within a segment.  Returns the
    segments and the names of the vector's places, ``<attribute>=<value>``.
    """
    stacked = rows.select(
        *segment,
        F.col(weight).cast("double").alias("_w"),
        F.inline(F.array(*[F.struct(F.lit(a).alias("_attr"), F.col(a).cast("string").alias("_val")) for a in attributes])),
    )
    sums = stacked.groupBy(*segment, "_attr", "_val").agg(F.sum("_w").alias("_w"))
    total = F.sum("_w").over(Window.partitionBy(*segment, "_attr"))
    shares = sums.withColumn("share", F.when(total > 0, F.coalesce("_w", F.lit(0.0)) / total).otherwise(F.lit(0.0)))
    shares = shares.withColumn("_feature", F.concat_ws("=", "_attr", F.coalesce(F.col("_val"), F.lit("null"))))
    index = StringIndexer(inputCol="_feature", outputCol="at", stringOrderType="alphabetAsc").fit(shares)
    entries = F.collect_list(F.struct(F.col("at").cast("int").alias("at"), "share"))
    wide = index.transform(shares).groupBy(*segment).agg(_sparse(F.lit(len(index.labels)), entries).alias("features"))
    return wide, list(index.labels)


def cluster_segments(
    rows: DataFrame,
    segment: Sequence[str],
    attributes: Sequence[str],
    weight: str,
    k: int = 4,
    seed: int = 42,
) -> tuple[DataFrame, object]:
    """Assign every segment to one of ``k`` k-means clusters of similar mix; returns (assignments, model)."""
    # One row per segment: small, and read by every k-means pass, so it is computed once.
    assembled = mix_features(rows, segment, attributes, weight)[0].persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    out = model.transform(assembled).select(*segment, F.col("cluster").cast("int").alias("cluster"), "features")
    return out, model
