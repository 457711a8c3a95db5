"""Vector searches against brute force, with vectors that take no part."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paymart.llm.nearest import nearest_neighbours
from paymart.llm.top_scores import top_inner_products


def made_up_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(20, size=1500)] + 0.4 * rng.normal(size=(1500, 16))
    vectors[10] = vectors[20] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2010, [None] * 16), (2020, [float("nan")] * 16), (2030, [float("inf")] * 16)]
    return vectors, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def expected(values: np.ndarray, query: int) -> list[int]:
    scores = (values * values[query]).sum(1)
    scores[query] = -np.inf
    return np.lexsort((np.arange(len(values)), -scores))[:5].tolist()


def test_inner_products_are_exact(spark):
    vectors, frame = made_up_vectors(spark)
    whole = np.floor(256 * vectors)
    found = top_inner_products(frame, F.col("vec_id") % 50 == 0).toPandas().sort_values("rank")
    assert found["query_id"].nunique() == 30
    for query, rows in found.groupby("query_id"):
        assert rows["vec_id"].tolist() == expected(whole, query)
        assert rows["score"].tolist() == [int(whole[i] @ whole[query]) for i in rows["vec_id"]]


def test_neighbours_are_mostly_found(spark):
    vectors, frame = made_up_vectors(spark)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).toPandas()
    hits = sum(len(set(rows["vec_id"]) & set(expected(unit, query))) for query, rows in found.groupby("query_id"))
    assert hits >= 0.9 * 150


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_inner_products(frame, F.lit(True)).count() == nearest_neighbours(frame, F.lit(True)).count() == 0
