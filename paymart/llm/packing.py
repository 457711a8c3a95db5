"""Pack tokenised documents into as few sequences of fixed length as possible."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.cluster import cut, stored
from paymart.llm.tokens import Encoder
from paymart.llm.words import text_slices

#: Pieces that one task packs at a time.
PARTITION = 2_048
#: Bytes of text that are tokenised at a time; a task holds several times as much.
TOKENISED = 1 << 20

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what is longer than ``capacity``.

    A document is its token ids and a closing id 0, so an empty or null text
    has one token.  Of a longer document the first piece takes what is left
    over and all others are full.  Returns a row per piece: doc_id, piece
    (from 0), start, length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers) and, if ``with_ids``, those bytes as ``ids``.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            for part in text_slices(batch, size=TOKENISED):
                ids, bounds = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                row, number, start, length, crc, data = [], [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    cuts = [a, *range(a + ((b - a) % capacity or capacity), b, capacity), b] if b - a > capacity else [a, b]
                    for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        row.append(i)
                        number.append(k)
                        start.append(x - a)
                        length.append(y - x)
                        crc.append(zlib.crc32(ids[x:y]))
                        if with_ids:
                            data.append(ids[x:y].tobytes())
                columns = [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())] if with_ids else columns, names=[*names, "ids"] if with_ids else names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pieces, _PIECES + (", ids binary" if with_ids else ""))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of every piece and its place there.

    Bins with the same room are interchangeable, so a set of rooms (the bits
    of one number) finds the tightest bin without a search.
    """
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[i], places[i] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, places


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    The bound is the best over a family of dual-feasible functions: for a
    threshold t, pieces over capacity - t count as full bins, pieces under t
    as nothing, and the others by their length.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    large = number[-1] - number[capacity - t]
    weight = large * capacity + total[capacity - t] - below
    halves = number[-1] - number[capacity // 2]  # no two of these share a bin
    return int(max(halves, -(-weight.max() // capacity)))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, and any other columns).

    Every task packs about ``PARTITION`` pieces best-fit decreasing and
    compares its number of bins with a lower bound.  It keeps its bins but
    for the emptiest: one where the bound is met, several for each bin above
    the bound.  The pieces of those bins are dealt out anew among fewer
    tasks and packed again, until one task packs the last of them.  Lengths
    are from 1 to ``capacity``; an empty table stays empty.  Within a
    sequence offsets leave no gap.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    left, packed, turn = cut(pieces), [], 0
    while True:
        tasks = max(1, -(-left.count() // PARTITION))

        task = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(tasks)).cast("long")
        dealt = cut(
            left.withColumn("_task", task).groupBy("_task").applyInPandas(_packing(columns, capacity, turn, tasks == 1), f"{schema}, sequence_id long, offset long, _settled boolean")
        )
        packed.append(dealt.where("_settled").drop("_settled"))
        if tasks == 1:
            break
        left, turn = cut(dealt.where("not _settled").select(*columns)), turn + 1
    out = packed[0]
    for more in packed[1:]:
        out = out.union(more)
    return out


def _packing(columns: list[str], capacity: int, turn: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def packing(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        lengths = group["length"].to_numpy(np.int64)
        bins, places = best_fit(lengths, capacity)
        room = capacity - np.bincount(bins, lengths).astype(np.int64)
        above = len(room) - least_bins(lengths, capacity)
        emptiest = np.argsort(-room, kind="stable")[: 0 if last else 1 + 8 * above]
        number = (turn << 56) + (int(group["_task"].iloc[0]) << 24) + bins
        settled = ~np.isin(bins, emptiest[room[emptiest] > 0])
        return group[columns].assign(sequence_id=number, offset=places, _settled=settled)

    return packing


def packed_tokens(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) with their token ids and their place in a packed sequence.

    Only lengths go through the packing.  The ids, which are far larger, are
    made again afterwards and shuffled once.  Rows are told apart by a number
    of their own, so a document may come several times or have no doc_id.
    Returns the columns of ``token_pieces`` with ids, sequence_id and offset.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")))
    rows = numbered.select(F.col("row").alias("doc_id"), "text")
    packed = pack(token_pieces(rows, tokenizer_dir, capacity), capacity).withColumnRenamed("doc_id", "row")
    ids = token_pieces(rows, tokenizer_dir, capacity, with_ids=True).select(F.col("doc_id").alias("row"), "piece", "ids")
    placed = packed.join(numbered.select("row", "doc_id"), "row").join(ids, ["row", "piece"])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")
