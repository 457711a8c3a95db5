"""Whitened vectors equal a direct computation, whatever the spectrum."""

from __future__ import annotations

import numpy as np
import pytest

from paymart.llm.queries import whitened_vectors
from paymart.llm.whitening import principal_axes, whiten

RANDOM = np.random.default_rng(0)


@pytest.mark.parametrize(
    "values",
    [[5.0] * 5 + [5 + 1e-9, 3, 3 - 1e-10, 1], [1.0] * 9, [0.0] * 6 + [1e-3, 1e3, 1e3], 1 + 1e-14 * RANDOM.random(20), 1 + 1e-7 * RANDOM.random(20), np.logspace(-12, 3, 20)],
)
def test_axes_of_clustered_spectra(values):
    basis = np.linalg.qr(RANDOM.normal(size=(len(values), len(values))))[0]
    matrix = (basis * np.array(values)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, axes = principal_axes(matrix)
    scale = np.abs(matrix).max()
    assert np.abs(matrix @ axes - axes * found).max() < 1e-16 * scale
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-16
    assert (np.diff(found) <= 0).all()


def _direct(vectors: np.ndarray, components: int):
    """Whitened values (up to sign), squared distances and parts of the variance by dense algebra."""
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(np.cov(centred.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = ((len(x) * x.astype(object) - x.sum(0)) ** 2).sum(1)
    return centred @ axes / np.sqrt(values), deviation.astype(np.int64), values / np.trace(np.cov(centred.T, bias=True))


def test_job_equals_direct_computation(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").toPandas()
    usable = table["embedding"].map(lambda v: v is not None and all(c is not None and np.isfinite(c) for c in v))
    table = table[usable].sort_values("vec_id", kind="stable")
    want, deviation, explained = _direct(np.array(table["embedding"].tolist(), float), 32)
    got = whitened_vectors(spark, odd_dir).toPandas().sort_values(["vec_id", "component"], kind="stable")
    values = got["whitened"].to_numpy().reshape(-1, 32)
    assert np.allclose(values, want * np.sign((values * want).sum(0)), atol=1e-8)
    assert (got["deviation"].to_numpy().reshape(-1, 32) == deviation[:, None]).all()
    assert np.allclose(got["explained"].to_numpy().reshape(-1, 32), explained, rtol=1e-9)
    assert (got["n"] == len(table)).all() and (got["identity_error"] < 1e-9).all()


def test_unusable_and_flat_vectors(spark):
    schema = "vec_id long, embedding array<float>, component string"
    good = [(i, [float(i % 3), float(i % 2), 7.0], "x") for i in range(12)]
    odd = [(90, None, "x"), (91, [1.0, None, 2.0], "x"), (92, [1.0, float("nan"), 2.0], "x"), (93, [1.0], "x"), (None, [1.0, 0.0, 7.0], "x")]
    got = whiten(spark.createDataFrame(good + odd, schema)).toPandas()
    # The third dimension never differs, so it adds no component.
    assert got["component"].max() == 2 and len(got) == 2 * 13 and got["vec_id"].isna().sum() == 2
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "")], schema)).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(i, [float(i) * 2.0**21, -float(i)]) for i in range(4)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=1).toPandas()
    x = [[int(c * 64) + 1_000_000 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    want = [sum((4 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert got.sort_values("vec_id")["deviation"].tolist() == want
