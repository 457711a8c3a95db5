"""Remove passages that already stand in an earlier place of the corpus.

A window is a fixed number of consecutive words.  The smallest hash of a few
neighbouring words inside a window is its anchor, so equal windows have equal
anchors wherever they stand, and neighbouring windows mostly share theirs.
Stretches with an anchor that occurs once are set aside; the others meet in
shards by anchor, and an FM-index of each shard finds where their windows
occur.  Anchors with more stretches than a shard should hold are settled
window by window instead, by the hash of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.cluster import cut
from paymart.llm.wavelet import FmIndex
from paymart.llm.words import Words, sequence_hashes, span_hashes, split_words, text_slices

#: Words that make an anchor.
ANCHOR = 4
#: Stretches that one task indexes, and the most of one anchor that go into an index.
SHARD = 16_384
#: Bits of the filter that tells repeated anchors (4 MB); the fuller it is, the more stretches go on for nothing.
FILTER_BITS = 1 << 25

_STRETCHES = "anchor long, digest long, doc_id long, start long, windows long"


def _stretches(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: their first window, number of windows and anchor."""
    grams = sequence_hashes(words.hash, ANCHOR)
    span = length - ANCHOR + 1
    place, reach = np.arange(len(grams)), 1
    while reach < span:
        step = min(reach, span - reach)
        one, other = place[: len(place) - step], place[step:]
        place = np.where(grams[other] < grams[one], other, one)
        reach += step
    count = np.maximum(0, np.diff(words.first) - length + 1)
    ends = np.cumsum(count)
    window = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.first[:-1] - ends + count, count)
    if not len(window):
        return window, window, grams[:0]
    anchor = place[window]
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
    new[(ends - count)[count > 0]] = True
    at = np.flatnonzero(new)
    return window[at], np.diff(np.append(at, len(window))), grams[anchor[at]]


def _anchors(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, times = np.unique(_stretches(split_words(part.column("text")), length)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.minimum(times, 2))], names=["anchor", "times"])

    return anchors


def _single_windows(length: int, crowded: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window with a crowded anchor, as a stretch of its own."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                start, windows, anchor = _stretches(words, length)
                kept = np.isin(anchor.view(np.int64), crowded.value)
                start, windows, anchor = start[kept], windows[kept], anchor[kept]
                to = np.cumsum(windows)
                window = np.arange(to[-1] if len(to) else 0) + np.repeat(start - to + windows, windows)
                digest = span_hashes(words.hash, window, window + length, None)
                row = np.searchsorted(words.first, window, "right") - 1
                columns = [np.repeat(anchor, windows).view(np.int64), digest.view(np.int64), part.column("doc_id").take(pa.array(row)), window - words.first[row], np.ones(len(window), np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["anchor", "digest", "doc_id", "start", "windows"])

    return single


def _first_places(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "start")).alias("place"), F.count("*").alias("times"))


def _later_copies(stretches: DataFrame, distinct: DataFrame) -> DataFrame:
    """The places of whole stretches that also stand earlier."""
    same = ["anchor", "digest"]
    first = distinct.where("times > 1").select(*same, F.col("place.doc_id").alias("first_doc"), F.col("place.start").alias("first_start"))
    return stretches.join(first, same).where("doc_id > first_doc or start > first_start").select("doc_id", "start", "windows")


def _found(length: int, repeated: object, crowded: object | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The stretches whose anchor passes the filter.

    Given the crowded anchors, the others come with their words, which are 32 bits of each word's hash, and equal
    stretches of neighbouring rows come once.
    """
    with_words = crowded is not None

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                start, windows, anchor = _stretches(words, length)
                bit = anchor % np.uint64(FILTER_BITS)
                kept = (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                if with_words:
                    kept &= ~np.isin(anchor.view(np.int64), crowded.value)
                start, windows, anchor = start[kept], windows[kept], anchor[kept]
                end = start + windows + length - 1
                row = np.searchsorted(words.first, start, "right") - 1
                digest = span_hashes(words.hash, start, end, None)
                if with_words:  # the first place of equal stretches will do
                    ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                    order = np.lexsort((start, ids[row], digest))
                    first = order[np.unique(digest[order], return_index=True)[1]]
                    start, end, windows, anchor, row, digest = (x[first] for x in (start, end, windows, anchor, row, digest))
                columns = [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array(start - words.first[row]), pa.array(windows)]
                names = ["anchor", "digest", "doc_id", "start", "windows"]
                if with_words:
                    size = end - start
                    to = np.cumsum(size)
                    index = np.arange(to[-1] if len(to) else 0) + np.repeat(start - to + size, size)
                    short = (words.hash[index] >> np.uint64(32)).astype(np.uint32)
                    offsets = np.concatenate([[0], to * 4]).astype(np.int64)
                    packed = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(short)])
                    columns.append(packed.cast(pa.binary()))
                    names.append("words")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return found


def _indexed(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Find in one shard the windows that also start earlier.  Each distinct stretch stands at its first place."""

    def indexed(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "start"])
        words = [np.frombuffer(w, np.uint32) for w in shard["words"]]
        sizes = np.array([len(w) + 1 for w in words])
        begin = np.cumsum(sizes) - sizes
        text = np.zeros(sizes.sum(), np.int64)
        inside = np.ones(len(text), bool)
        inside[begin + sizes - 1] = False  # a zero ends each stretch
        text[inside] = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
        doc, start, windows = (shard[c].to_numpy() for c in ("doc_id", "start", "windows"))
        stretch = np.repeat(np.arange(len(shard)), windows)
        within = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
        window = begin[stretch] + within
        index = FmIndex(text)
        left, low, high = index.repeated(text, window, length)
        # Places in corpus order; the smallest of a suffix range is where its window starts first.
        corpus = np.lexsort((start[stretch] + within, doc[stretch]))
        order = np.full(len(text), len(text))
        order[window[corpus]] = np.arange(len(corpus))
        by_suffix = np.append(order[index.order], len(text))
        ranges, which = np.unique(low, return_index=True)
        if len(ranges):
            cuts = np.column_stack([ranges, high[which]]).ravel()
            earliest = np.minimum.reduceat(by_suffix, cuts)[::2]
            left = left[earliest[np.searchsorted(ranges, low)] < order[window[left]]]
        return pd.DataFrame({"doc_id": doc[stretch[left]], "start": start[stretch[left]] + within[left], "windows": 1})

    return indexed


def _kept(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                data = words.data.tobytes()
                start, end = words.start.tolist(), words.end.tolist()
                total, removed, texts = [], [], []
                for i, repeats in enumerate(part.column("repeats")):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    gone = np.zeros(b - a + 1, np.int64)
                    if repeats.is_valid:
                        for place in repeats.values.to_pylist():
                            first, last = min(place["start"], b - a), min(place["start"] + place["windows"] + length - 1, b - a)
                            gone[first] += 1
                            gone[last] -= 1
                    stay = np.flatnonzero(np.cumsum(gone)[:-1] == 0) + a
                    total.append(b - a)
                    removed.append(b - a - len(stay))
                    texts.append(b" ".join([data[start[j] : end[j]] for j in stay.tolist()]))
                columns = [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    return kept


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word that a repeated window of ``length`` words covers.

    A window is repeated if its words also start earlier: in a smaller
    doc_id, or before it in the same document.  All windows are judged on the
    texts as they come.  ``docs`` needs doc_id (long) and text; words end at
    blanks.  Rows that share a doc_id should share their text and count as
    one place; rows without doc_id are left whole and repeat nothing.

    Returns doc_id, n_words, n_removed and kept, the UTF-8 bytes of the words
    left, joined by single blanks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = rows.where("doc_id is not null")
    repeated = known.select("text").mapInArrow(_anchors(length), "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
    bit = F.pmod("anchor", F.lit(FILTER_BITS)).cast("long")
    blocks = repeated.groupBy(F.shiftright(bit, 6).alias("block")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(anchor, {FILTER_BITS}L) & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64).view(np.uint64)
    passing = spark.sparkContext.broadcast(bits)

    same = ["anchor", "digest"]
    stretches = known.mapInArrow(_found(length, passing), _STRETCHES)
    distinct = cut(_first_places(stretches))
    # Later copies of a whole stretch are repeats; of its first place the index tells.
    copies = _later_copies(stretches, distinct)
    # At most one anchor for each SHARD stretches.
    many = distinct.groupBy("anchor").count().where(F.col("count") > SHARD).select("anchor").toPandas()["anchor"].to_numpy(np.int64)
    crowded = spark.sparkContext.broadcast(many)
    if len(many):
        single = known.mapInArrow(_single_windows(length, crowded), _STRETCHES)
        copies = copies.union(_later_copies(single, _first_places(single)))
    shard = F.pmod("anchor", F.lit(max(1, -(-distinct.count() // SHARD))))
    indexed = (
        known.mapInArrow(_found(length, passing, crowded), _STRETCHES + ", words binary")
        .withColumn("shard", shard)
        .repartition("shard")
        .groupBy("shard", *same)
        .agg(F.min(F.struct("doc_id", "start")).alias("place"), F.first("windows").alias("windows"), F.first("words").alias("words"))
        .select("shard", "place.*", "windows", "words")
        .groupBy("shard")
        .applyInPandas(_indexed(length), "doc_id long, start long, windows long")
    )
    places = copies.union(indexed).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    return rows.join(places, "doc_id", "left").mapInArrow(_kept(length), "doc_id long, n_words long, n_removed long, kept binary")

