"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.words import mix, sequence_hashes, split_words, text_slices

#: Weight positions.  The model and each of its updates have this size whatever the corpus.
DIMENSIONS = 1 << 18
#: At most this many labelled documents are learnt from, picked evenly by a hash of their id.
TRAINING_ROWS = 8_192
EPOCHS = 4
#: Documents that score at least this much count as toxic.
LIMIT = 0.7

#: Words are runs of digits, letters and non-ASCII characters.
_MARKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


class Settings(NamedTuple):
    """Of the learner: step size and its offset, sparsity, shrinkage, and the weight of a toxic row."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    toxic: float = 3.0


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Of every text, the distinct positions of its words, word pairs and pairs around one word."""
    words = split_words(texts, _MARKS, lower=True)
    single = words.hash
    pair = sequence_hashes(single, 2)
    around = mix(single[:-2] * np.uint64(3) + single[2:]) if len(single) > 2 else single[:0]
    single, pair, around = ((x >> np.uint64(46)).astype(np.uint32) for x in (single, pair, around))
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield np.unique(np.concatenate([single[a:b], pair[a : max(a, b - 1)], around[a : max(a, b - 2)]]))


def _probability(total: float) -> float:
    return 1 / (1 + float(np.exp(-np.clip(total, -30, 30))))


def weights(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    """The model that the learner's sums stand for; most positions are zero."""
    return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def learn(rows: list[tuple[np.ndarray, int]], z: np.ndarray, n: np.ndarray, s: Settings) -> None:
    """Update the sums ``z`` and ``n`` row by row; the last position is the bias."""
    for found, label in rows:
        at = np.append(found, len(z) - 1)
        w = weights(z[at], n[at], s)
        g = (_probability(w.sum()) - label) * (s.toxic if label else 1)
        step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / s.alpha
        z[at] += g - step * w
        n[at] += g * g


class Model(NamedTuple):
    """The positions whose weight is not zero; the bias stands at ``DIMENSIONS``."""

    position: np.ndarray
    weight: np.ndarray


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, settings: Settings = Settings()) -> Model:
    """Fit a model to ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    FTRL-proximal goes through its rows in order, so one task learns from a
    sample of at most ``rows`` documents; rows without id or label are left
    out, and a document labelled twice counts as toxic if either label does.
    The sample and the order depend on the ids only.  With no labelled
    document every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(order, "doc_id")
        .limit(rows)
    )
    learnt = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(sample), "doc_id")
        .mapInArrow(_training_rows, "doc_id long, toxic int, found binary")
        .repartition(1)
        .sortWithinPartitions(order, "doc_id", "found")
        .mapInArrow(lambda batches: _learnt(batches, settings), "position int, weight double")
        .toPandas()
    )
    return Model(learnt["position"].to_numpy(np.int64), learnt["weight"].to_numpy(np.float64))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            found = pa.array([x.tobytes() for x in features(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), found], names=["doc_id", "toxic", "found"])


def _learnt(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    rows = [
        (np.frombuffer(found, np.uint32), toxic)
        for batch in batches
        for found, toxic in zip(batch.column("found").to_pylist(), batch.column("toxic").to_pylist(), strict=True)
    ]
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
    for _ in range(EPOCHS):
        learn(rows, z, n, settings)
    w = weights(z, n, settings)
    at = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(w[at])], names=["position", "weight"])


def _scores(texts: pa.Array, dense: np.ndarray) -> np.ndarray:
    return np.array([_probability(dense[found].sum() + dense[DIMENSIONS]) for found in features(texts)])


def _dense(model: Model) -> np.ndarray:
    dense = np.zeros(DIMENSIONS + 1)
    dense[model.position] = model.weight
    return dense


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a null text scores like an empty one."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = _dense(model)
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_scores(part.column("text"), dense))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, limit: float = LIMIT) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``limit``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = _dense(model)
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(_scores(part.column("text"), dense) < limit))

    return docs.mapInArrow(clean, docs.schema)
