"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Karmarkar-Karp differencing: a partial partition spreads some groups over
all shards.  The two with the largest spread are added up again and again,
one in opposite order, so that large and small shares meet.  Tasks do this
for their groups, and what they leave is combined the same way in rounds.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.cluster import cut

#: Groups that one task spreads, and partial partitions that one task combines.
GROUPS = 2_048
COMBINED = 256
#: Parts, of an even share each, that a text with more bytes than one is dealt into.
PARTS = 16
#: Rows that are numbered together.
NUMBERED = 4_096


def differencing(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows; a column per shard) into one.

    Returns for each row and column the shard it ends in.
    """
    shards = partials.shape[1]
    order = np.argsort(-partials, axis=1, kind="stable")
    heap = [(int(x[0] - x[-1]) * -1, i, x) for i, x in enumerate(np.take_along_axis(partials, order, 1).tolist())]
    heapq.heapify(heap)
    made: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a, one = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        total = [x + y for x, y in zip(one, reversed(other), strict=True)]
        by_size = sorted(range(shards), key=total.__getitem__, reverse=True)
        made.append((a, b, by_size))
        merged = [total[i] for i in by_size]
        heapq.heappush(heap, (merged[-1] - merged[0], len(partials) + len(made) - 1, merged))
    # From the last combination back to the rows: where each column of a partition went.
    place: dict[int, list[int]] = {heap[0][1]: list(range(shards))} if heap else {}
    for i in range(len(made) - 1, -1, -1):
        a, b, by_size = made[i]
        own = place.pop(len(partials) + i)
        went = [0] * shards
        for new, old in enumerate(by_size):
            went[old] = own[new]
        place[a], place[b] = went, went[::-1]
    out = np.empty_like(order)
    np.put_along_axis(out, order, np.array([place[i] for i in range(len(partials))], np.int64).reshape(partials.shape), 1)
    return out


def _spreading(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def spread(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["bytes", "text_hash", "text_crc32", "part"], ascending=False)
        partials = np.zeros((len(group), shards), np.int64)
        partials[:, 0] = group["bytes"]
        return group.assign(column=differencing(partials)[:, 0])

    return spread


def _combining(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        wide = rows.pivot(index="node", columns="column", values="bytes").reindex(columns=range(shards)).fillna(0).sort_index()
        went = differencing(wide.to_numpy(np.int64))
        return pd.DataFrame({
            "node": np.repeat(wide.index.to_numpy(), shards), "above": rows["above"].iloc[0], "column": np.tile(np.arange(shards), len(wide)),
            "went": went.ravel(), "bytes": wide.to_numpy(np.int64).ravel(),
        })

    return combine


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard from 0 to ``shards`` - 1.

    A row's size is the UTF-8 bytes of its text and one more; a null text
    has none.  Rows with equal texts stay in one shard, unless together they
    exceed an even share: then they are numbered and dealt into equal parts of
    a small part of one.  Returns doc_id, size, text_crc32, shard and slot, which numbers the
    rows of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = cut(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    key = ["text_hash", "text_crc32", "size"]
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    copies = rows.groupBy(*key).agg(F.count("*").alias("copies"))
    share = F.col("copies") * F.col("size") * shards / max(total, 1)
    copies = cut(copies.withColumn("parts", F.when(share <= 1, 1).otherwise(F.least(F.col("copies"), F.ceil(share * PARTS))).cast("int")))
    common = F.broadcast(copies.where("parts > 1"))  # less than one text per shard
    split = _numbered(rows.join(common, key), key, F.ceil(F.col("copies") / NUMBERED)).withColumn("part", (F.col("slot") % F.col("parts")).cast("int"))
    whole = rows.join(common, key, "left_anti").withColumn("part", F.lit(0))
    rows = cut(split.select("doc_id", *key, "part").unionByName(whole.select("doc_id", *key, "part")))
    groups = rows.groupBy(*key, "part").agg(F.sum("size").alias("bytes"))
    nodes = max(1, -(-groups.count() // GROUPS))
    node = F.pmod(F.xxhash64(*key, "part", F.lit(2)), F.lit(nodes)).cast("long")
    kinds = "text_hash long, text_crc32 long, size long, part int, bytes long, node long, column long"
    spread = cut(groups.withColumn("node", node).groupBy("node").applyInPandas(_spreading(shards), kinds))

    # Each round combines partial partitions and notes where their columns go.
    left = spread.groupBy("node", "column").agg(F.sum("bytes").alias("bytes"))
    went = spread.select("node", "column").distinct().select("node", "column", F.col("node").alias("above"), F.col("column").alias("shard"))
    while True:
        above = F.floor(F.col("node") / COMBINED).alias("above")
        combined = cut(left.select("*", above).groupBy("above").applyInPandas(_combining(shards), "node long, above long, column long, went long, bytes long"))
        step = combined.select(F.col("node").alias("_node"), F.col("column").alias("_column"), F.col("above").alias("_above"), "went")
        went = went.join(step, (F.col("above") == F.col("_node")) & (F.col("shard") == F.col("_column"))).select("node", "column", F.col("_above").alias("above"), F.col("went").alias("shard"))
        left = combined.groupBy(F.col("above").alias("node"), F.col("went").alias("column")).agg(F.sum("bytes").alias("bytes"))
        nodes = -(-nodes // COMBINED)
        if nodes == 1:
            break
    placed = spread.join(went, ["node", "column"]).select(*key, "part", F.col("shard").cast("int"))
    dealt = cut(rows.join(placed, [*key, "part"]).select("doc_id", "size", "text_crc32", "shard"))
    return _numbered(dealt, ["shard"], F.lit(max(1, -(-n // NUMBERED)))).select("doc_id", "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame, by: list[str], runs: Column) -> DataFrame:
    """Add ``slot``, from 0 within ``by``: rows are numbered in ``runs`` small runs, which start where the earlier ones end."""
    rows = rows.withColumn("_run", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(3)), runs))
    earlier = Window.partitionBy(*by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*by, "_run").count().select(*by, "_run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_from"))
    within = F.row_number().over(Window.partitionBy(*by, "_run").orderBy("doc_id", "text_crc32")) - 1
    return rows.withColumn("_within", within).join(starts, [*by, "_run"]).withColumn("slot", F.col("_from") + F.col("_within"))
