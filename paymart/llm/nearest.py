"""Approximate nearest neighbours by cosine over balanced, overlapping posting lists.

Vectors are listed under the centroids near them; one between several
centroids goes into each of their lists.  A graph over the centroids finds
the lists near a query, and only those whose distance is within a ratio of
the nearest are read.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.cluster import cut
from paymart.llm.top_scores import best, usable

#: Vectors that the centroids are fitted to at most, picked by a hash of their id.
SAMPLE = 20_000
#: Vectors per list that the number of lists aims at, and the most lists: centroids are sent to every task.
LISTED = 128
MOST_LISTS = 4_096
#: A vector is listed, and a list is read, up to this ratio to the nearest centroid's distance.
LIST_RATIO = 1.1
READ_RATIO = 1.2
COPIES = 4
#: Neighbouring lists that one task reads together, in parts of about this many entries, for this many queries at once.
REGION = 32
PART = 16_384
BLOCK = 256
_NEIGHBOURS = 24


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def balanced_centroids(vectors: np.ndarray, most: int) -> np.ndarray:
    """Split unit vectors by two-means until no cluster has more than ``most`` members."""
    todo, done = [np.arange(len(vectors))], []
    while todo:
        members = todo.pop()
        own = vectors[members]
        centre = own.mean(0)
        if len(members) > most:
            # Start from the member farthest from the centre and the one farthest from that.
            one = own[np.argmin(own @ centre)]
            axis = one - own[np.argmin(own @ one)]
            for _ in range(4):
                along = own @ axis
                right = along > np.median(along)
                if not right.any() or right.all():
                    break
                axis = own[right].mean(0) - own[~right].mean(0)
            if right.any() and not right.all():
                todo += [members[right], members[~right]]
                continue
        done.append(centre / max(np.sqrt(centre @ centre), 1e-12))
    return np.array(done)


class Centroids:
    """Centroids with a graph that joins each to its nearest others."""

    def __init__(self, centres: np.ndarray) -> None:
        self.centres = centres
        near = np.argsort(-(centres @ centres.T), axis=1, kind="stable")[:, : _NEIGHBOURS + 1]
        links: list[set[int]] = [set(row.tolist()) for row in near]
        for a, row in enumerate(near.tolist()):
            for b in row:
                links[b].add(a)
        self.links = [np.array(sorted(x)) for x in links]

    def near(self, query: np.ndarray, ratio: float) -> list[int]:
        """Best-first search from a few entries; lists within ``ratio`` of the nearest distance."""
        seen = np.zeros(len(self.centres), bool)
        entries = np.arange(0, len(self.centres), max(1, len(self.centres) // 16))
        seen[entries] = True
        found = [(d, c) for d, c in zip(self._distances(query, entries), entries.tolist(), strict=True)]
        queue = list(found)
        heapq.heapify(queue)
        nearest = min(found)[0]
        while queue:
            distance, centre = heapq.heappop(queue)
            if distance > ratio * nearest and distance > heapq.nsmallest(8, found)[-1][0]:
                break
            new = self.links[centre][~seen[self.links[centre]]]
            seen[new] = True
            for d, c in zip(self._distances(query, new), new.tolist(), strict=True):
                found.append((d, c))
                heapq.heappush(queue, (d, c))
                nearest = min(nearest, d)
        return [c for d, c in found if d <= ratio * nearest]

    def _distances(self, query: np.ndarray, which: np.ndarray) -> list[float]:
        return np.sqrt(np.maximum(0, 2 - 2 * (self.centres[which] @ query))).tolist()


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.concatenate(vectors.to_numpy()).reshape(len(vectors), -1)


def _listing(index: Centroids) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The lists that each vector belongs to."""

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                distance = np.sqrt(np.maximum(0, 2 - 2 * (_unit(_matrix(rows["embedding"])) @ index.centres.T)))
                order = np.argsort(distance, axis=1, kind="stable")[:, :COPIES]
                near = np.take_along_axis(distance, order, 1)
                yield rows.assign(list=[o[n <= LIST_RATIO * n[0]].tolist() for o, n in zip(order, near, strict=True)])

    return lists


def _asking(index: Centroids) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The lists that each query reads, one row per region."""

    def regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                chosen = [np.sort(index.near(u, READ_RATIO)) for u in _unit(_matrix(rows["embedding"]))]
                parts = [np.split(c, np.flatnonzero(np.diff(c // REGION)) + 1) for c in chosen]
                each = np.repeat(np.arange(len(rows)), [len(p) for p in parts])
                lists = [p.tolist() for some in parts for p in some]
                yield rows.iloc[each].assign(region=[p[0] // REGION for p in lists], lists=lists)

    return regions


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """About the ``k`` vectors of largest cosine to each query.

    ``vectors`` needs vec_id (long) and embedding, all of one length.  Queries
    are the rows where ``is_query`` holds; a row with the query's own vec_id
    is no candidate.  Vectors that are null, zero or hold null or non-finite
    components, and rows without vec_id, take no part.  Every other vector is
    listed.  Returns query_id, rank (from 1), vec_id and score, the exact
    cosine in double precision, ties by smaller vec_id.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = cut(
        vectors.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long"), vector.alias("embedding"), is_query.alias("asks"))
    )
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    if not len(sample):
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    lists = min(MOST_LISTS, -(-rows.count() // LISTED))
    index = Centroids(balanced_centroids(_unit(np.array(sample.tolist())), -(-len(sample) // lists)))
    listed = rows.select("vec_id", "embedding").mapInPandas(_listing(index), "vec_id long, embedding array<double>, list array<int>")
    listed = cut(listed.withColumn("list", F.explode("list")).withColumn("region", F.floor(F.col("list") / REGION).cast("int")))
    asked = rows.where("asks").select("vec_id", "embedding").mapInPandas(_asking(index), "vec_id long, embedding array<double>, region int, lists array<int>")
    parts = listed.groupBy("region").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    listed = listed.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    asked = asked.join(parts, "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = asked.groupBy("region", "part").cogroup(listed.groupBy("region", "part")).applyInPandas(_reading(k), "query_id long, vec_id long, score double")
    return best(found.dropDuplicates(["query_id", "vec_id"]), k)


def _reading(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The best ``k`` of each query over all lists it reads in a region.

    Matrix products pick the candidates, with every tie; those get their exact score.
    """

    def read(queries: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})
        if not len(queries) or not len(listed):
            return none
        ids, rows, lists = listed["vec_id"].to_numpy(), _matrix(listed["embedding"]), listed["list"].to_numpy()
        asking, vectors = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])
        norms, lengths = (np.sqrt((x * x).sum(1)) for x in (rows, vectors))
        unit_rows, unit_vectors = rows / norms[:, None], vectors / lengths[:, None]
        reads = np.repeat(np.arange(len(queries)), queries["lists"].map(len))
        read_lists = np.concatenate(queries["lists"].to_numpy())
        out = [none]
        for number in np.unique(lists):
            members = np.flatnonzero(lists == number)
            readers = reads[read_lists == number]
            for at in range(0, len(readers), BLOCK):
                some = readers[at : at + BLOCK]
                score = unit_vectors[some] @ unit_rows[members].T
                score[asking[some][:, None] == ids[members]] = -np.inf
                least = np.partition(score, -min(k, len(members)), axis=1)[:, -min(k, len(members))]
                query, member = np.nonzero((score >= least[:, None] - 1e-12) & (score > -np.inf))
                query, member = some[query], members[member]
                exact = (rows[member] * vectors[query]).sum(1) / (norms[member] * lengths[query])
                out.append(_leading(pd.DataFrame({"query_id": asking[query], "vec_id": ids[member], "score": exact}), k))
        return _leading(pd.concat(out), k)

    return read


def _leading(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of each query, each once."""
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(["query_id", "vec_id"])
    return found[found.groupby("query_id").cumcount() < k]
