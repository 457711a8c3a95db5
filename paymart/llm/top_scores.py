"""Exact top-k search by inner product with MaxScore over inverted lists.

A vector is read as a document whose terms are its components.  A term can
raise a query's score by at most its weight times the largest impact in its
list; lists whose bounds together cannot reach the k-th best score are not
essential, and documents found in no essential list need no look.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.cluster import cut

#: Vectors in one shard, and queries that go through a shard together.
SHARD = 4_096
QUERIES = 1_024
_PROBED = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def crossed(rows: DataFrame, queries: DataFrame, rows_per_part: int = SHARD, queries_per_part: int = QUERIES) -> tuple[DataFrame, DataFrame]:
    """Deal ``rows`` into shards and ``queries`` into blocks, and send each block to each shard.

    Both get the columns shard and block; every pair of them is the work of one task.
    """
    shards = max(1, -(-rows.count() // rows_per_part))
    blocks = max(1, -(-queries.count() // queries_per_part))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    all_shards, all_blocks = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (shards, blocks))
    return rows.select("*", shard, all_blocks.alias("block")), queries.select("*", block, all_shards.alias("shard"))


def best(found: DataFrame, k: int) -> DataFrame:
    """Rank (query_id, vec_id, score) by score, ties by vec_id, and keep k of each query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, exactly.

    ``vectors`` needs vec_id (long) and embedding; components become the whole
    numbers floor(scale * x).  Queries are the rows where ``is_query`` holds;
    a row with the query's own vec_id is no candidate.  Vectors that are null
    or hold null or non-finite components, and rows without vec_id, take no
    part; shorter vectors end in zeros.  Returns query_id, rank (from 1),
    vec_id and score, ties by smaller vec_id.
    """
    rows = cut(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks")))
    shards, queries = crossed(rows.select("vec_id", "embedding"), rows.where("asks").select("vec_id", "embedding"))
    pairs = shards.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    return best(pairs.applyInPandas(_searching(k, scale), "query_id long, vec_id long, score long"), k)


def _searching(k: int, scale: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(queries):
            width = max(map(len, [*shard["embedding"], *queries["embedding"]]))
            ids = shard["vec_id"].to_numpy()
            index = Shard(ids, matrix(shard["embedding"], width, scale))
            for query, vector in zip(queries["vec_id"], matrix(queries["embedding"], width, scale), strict=True):
                found, scores = index.top(vector, k, query)
                out.append(pd.DataFrame({"query_id": query, "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def matrix(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """Whole components; doubles hold them and their sums of products exactly."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = np.floor(scale * np.asarray(vector, np.float64))
    return out


class Shard:
    """The inverted lists of one shard: for each component, the rows above and below zero."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        self.above, self.below = np.ascontiguousarray((values > 0).T), np.ascontiguousarray((values < 0).T)
        self.highest, self.lowest = values.max(0, initial=0), values.min(0, initial=0)

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best rows but those with id ``own``."""
        bound = np.where(query > 0, query * self.highest, query * self.lowest)
        terms = np.argsort(-bound, kind="stable")
        left = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)  # what the terms from here on can add
        unseen = self.ids != own
        rows, scores, least = np.empty(0, np.int64), np.empty(0), -np.inf
        for i, term in enumerate([*terms.tolist(), None]):
            if left[i] < least:
                break  # no essential list is left
            listed = unseen if term is None else unseen & (self.above if query[term] > 0 else self.below)[term]
            new = np.flatnonzero(listed)
            if not len(new):
                continue
            unseen[new] = False
            # An unseen row had nothing to gain from earlier terms, so their bounds stay out of its own.
            values, score = self.values[new], np.zeros(len(new))
            for a in range(0, len(terms), _PROBED):
                score += values[:, terms[a : a + _PROBED]] @ query[terms[a : a + _PROBED]]
                able = score + left[min(a + _PROBED, len(terms))] >= least
                if not able.all():
                    new, values, score = new[able], values[able], score[able]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, score])
            if len(rows) > k:
                order = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[order], scores[order]
            if len(rows) == k:
                least = scores.min()
        return self.ids[rows], scores.astype(np.int64)
