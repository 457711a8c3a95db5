"""Connected components over an edge table, without gathering it anywhere."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.session import ensure_checkpoint_dir


def cut(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it from there on."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like :func:`cut`, as a table whose size Spark knows when it plans joins."""
    folder = f"{ensure_checkpoint_dir(frame.sparkSession)}/table-{uuid.uuid4()}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b; long, no nulls) the smallest node it can reach.

    Each round hangs all neighbours of a node, and the node itself, under its
    smallest neighbour, so the number of rounds grows with the logarithm of
    the longest path.  Edges are halved and counted before each shuffle; a
    node with very many edges is only ever aggregated, never gathered.
    Returns (node, component), one row per node that has an edge; an empty
    edge table gives an empty result.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut(both.where("a <> b").distinct())
    label = cut(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).select("node", F.least("node", "component").alias("component")))
    while True:
        seen = both.join(label, both["b"] == label["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        # The label's own label, and what neighbours of the nodes under a label have seen.
        nearer = label.join(seen, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        hooks = nearer.groupBy(F.col("old").alias("root")).agg(F.min("near").alias("root_near"))
        found = cut(
            nearer.join(hooks, nearer["old"] == hooks["root"]).select(
                "node", "old", F.least("near", "root_near").alias("component")
            )
        )
        label = found.select("node", "component")
        if found.where("component <> old").isEmpty():
            return label


def empty_edges(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "a long, b long")
