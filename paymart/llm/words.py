"""Word boundaries and word hashes of text columns, for a whole Arrow batch at once.

A word is a run of bytes that are not separators.  Hashes are 64-bit, depend
only on the word's bytes and are the same in every process, so they can be
shuffled and compared between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct values stay distinct."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_BLOCK, n)
    if size not in _powers:
        if size > _BLOCK:  # a single word this long: not worth keeping
            return np.cumprod(np.full(size, _BASE)), np.cumprod(np.full(size, _INVERSE))
        _powers[size] = np.cumprod(np.full(size, _BASE)), np.cumprod(np.full(size, _INVERSE))
    return _powers[size]


class Words(NamedTuple):
    """Words of n texts: text i has words first[i] up to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def split_words(texts: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """Find and hash the words of every text; a null text has none.

    ``separators`` marks the separating byte values; ``lower`` reads A-Z as a-z.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(np.searchsorted(start, offsets), start, end, span_hashes(data, start, end), data)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray | None = _BYTE_VALUE) -> np.ndarray:
    """A polynomial hash of every span, by differences of one running sum per block.

    Starts and ends ascend; ``values`` gives each symbol of ``data`` its
    64-bit value, unless the data are such values.
    """
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        stop = max(at + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
        power, inverse = _power_tables(int(end[stop - 1] - low))
        value = data[low : end[stop - 1]]
        value = (value if values is None else values[value]) * power[: len(value)]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value)])
        s, e = start[at:stop] - low, end[at:stop] - low
        out[at:stop] = (total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)
        at = stop
    return mix(out)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n consecutive words (also of runs that cross texts)."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = (out + words[i : i + count]) * _BASE
    return mix(out)
