"""Whiten embeddings: uncorrelated components of unit variance, by falling variance.

Spark adds up exact whole-number moments of all vectors.  The eigenvectors of
their covariance come from a fast single-precision solver and are then
refined in extended precision by matrix products alone (Ogita and Aishima);
eigenvalues too close to be told apart that way are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.top_scores import usable

#: Components become the whole numbers floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Directions of less than this part of the largest variance are rounding, not signal.
FLAT = 1e-12
#: Eigenvalues that differ by less than this part of the largest entry are one to doubles.
EQUAL = 1e-15
_ROUNDS = 30
_LARGEST = 1 << 53


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The whole numbers of a batch of vectors, one row each, without ``SHIFT``."""
    vectors = batch.column("embedding")
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * float(SCALE)).reshape(len(vectors), -1)


def _moments(size: int, centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact sums of the centred vectors and of their products, one row per task and cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = _matrix(batch) - centre
            x = np.hstack([x, np.ones((len(x), 1))])
            # Products are summed in doubles as long as every sum is exact, else as Python integers.
            rows = max(1, int(_LARGEST / max(1.0, np.abs(x).max(initial=0)) ** 2))
            exact = rows > 1
            for at in range(0, len(x), rows if exact else 1024):
                part = x[at : at + (rows if exact else 1024)]
                part = part if exact else np.array([[int(v) for v in row] for row in part], object)
                product = part.T @ part
                total += product.astype(np.int64).astype(object) if exact else product
        cells = np.arange((size + 1) ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array([str(v) for v in total.ravel()])], ["cell", "total"])

    return add


def principal_axes(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = a.astype(np.longdouble)
    size = len(a)
    scale = max(np.abs(a).max(), np.finfo(np.float64).tiny)
    x = _orthonormal(np.linalg.eigh((a / scale).astype(np.float32))[1].astype(np.longdouble))
    eye = np.eye(size, dtype=np.longdouble)
    for _ in range(_ROUNDS):
        # What the columns lack to be orthogonal, and to make a diagonal matrix of a.
        r = eye - x.T @ x
        s = x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        off = np.abs(s - np.diag(values)).max() + scale * np.abs(r).max()
        near = max(2 * off, EQUAL * scale)
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= near
        np.fill_diagonal(close, True)
        correction = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        x = _orthonormal(x + x @ correction)
        x = _orthonormal(_solve_clusters(a, x, values, near))
        if np.abs(correction).max() < 1e-17:
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _orthonormal(x: np.ndarray) -> np.ndarray:
    """The orthonormal columns nearest to nearly orthonormal ones."""
    for _ in range(4):
        x = x + x @ (np.eye(len(x), dtype=x.dtype) - x.T @ x) / 2
    return x


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, near: np.longdouble) -> np.ndarray:
    """Turn the columns of each run of close eigenvalues so that they part them as well as doubles can."""
    order = np.argsort(values)
    runs = np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1)
    for run in runs:
        if len(run) > 1:
            own = x[:, run]
            small = own.T @ (a @ own)
            middle = np.trace(small) / len(run)
            small = small - middle * np.eye(len(run), dtype=np.longdouble)
            spread = np.abs(small).max()
            if spread > 0:
                x[:, run] = own @ np.linalg.eigh(((small + small.T) / (2 * spread)).astype(np.float64))[1].astype(np.longdouble)
    return x


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector on the ``components`` axes of largest variance, each scaled to variance one.

    ``vectors`` needs vec_id and embedding.  Vectors that are null, hold null
    or non-finite components, or are shorter than the longest, take no part;
    repeated rows count each.  A component c is read as x = floor(64 * c) + 1000000.
    Returns a row per vector and component (from 1): vec_id, component, n
    (vectors), deviation (sum over dimensions of (n * x - sum of x) squared,
    exact; the job fails where that exceeds a long), whitened, explained (part
    of the whole variance) and identity_error (largest difference between the
    covariance of ``whitened`` and the identity).  Directions in which the
    vectors do not differ have no component.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    size = rows.agg(F.max(F.size("embedding"))).first()[0]
    if not size:
        return rows.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == size)
    # Any whole-number centre near the mean keeps the products small; what it misses is taken out exactly below.
    means = rows.select(F.posexplode("embedding").alias("at", "c")).groupBy("at").agg(F.avg("c").alias("mean")).collect()
    centre = np.zeros(size)
    for row in means:
        centre[row["at"]] = np.round(row["mean"] * SCALE)
    cells = rows.mapInArrow(_moments(size, centre), "cell long, total string")
    summed = cells.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    moments = np.zeros((size + 1) ** 2, object)
    for row in summed:
        moments[row["cell"]] = int(row["total"])
    moments = moments.reshape(size + 1, size + 1)
    n, sums = moments[-1, -1], moments[:-1, -1]
    # n squared times the covariance, in whole numbers.
    exact = n * moments[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[np.longdouble(v) for v in row] for row in exact]) / np.longdouble(n) ** 2
    values, axes = principal_axes(covariance)
    kept = min(components, int((values > FLAT * max(values[0], 0)).sum()))
    turn = axes[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(turn.T @ covariance @ turn - np.eye(kept)).max(initial=0))
    explained = (values[:kept] / max(np.trace(covariance), np.finfo(np.float64).tiny)).astype(np.float64)
    shift = np.array([int(c) for c in centre], object)
    return rows.mapInArrow(_projection(turn.astype(np.float64), int(n), sums + n * shift, explained, error), schema)


def _projection(turn: np.ndarray, n: int, sums: np.ndarray, explained: np.ndarray, error: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kept = turn.shape[1]
    mean = np.array([float(s // n) + (s % n) / n for s in sums])
    step = 8_192

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                x = _matrix(batch)
                whitened = (x - mean) @ turn
                if _small(x, n, sums):
                    away = ((n * x.astype(np.int64) - sums.astype(np.int64)) ** 2).sum(1)
                else:
                    away = np.array([sum((n * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x], np.int64)
                count = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(np.repeat(np.arange(count), kept))),
                        pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)),
                        pa.array(np.full(count * kept, n)),
                        pa.array(np.repeat(away, kept)),
                        pa.array(whitened.ravel()),
                        pa.array(np.tile(explained, count)),
                        pa.array(np.full(count * kept, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return project


def _small(x: np.ndarray, n: int, sums: np.ndarray) -> bool:
    """Whether squared distances of n * x from the sums fit into longs."""
    furthest = n * np.abs(x).max(initial=0) + max(abs(int(s)) for s in sums)
    return furthest * furthest * len(sums) < float(1 << 62)
