"""Token counts of texts, without making their token ids.

A tokenizer first cuts a text into words (pre-tokens) and then each word into
pieces, so a text's count is the sum of its words' counts.  Tasks reduce their
texts to word frequencies; every distinct word of the corpus is then cut into
pieces once, where all tasks' lists of it meet, and only sums come back.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paymart.llm.tokens import ENDINGS, NUMBER, SPACE, UNKNOWN, code_points
from paymart.llm.words import span_hashes, text_slices

#: Text bytes whose words meet in one group; it bounds the memory of a task.
GROUPED = 8 << 20
#: Text bytes whose word frequencies are counted together.
COUNTED = 1 << 20

#: Texts, and uses of a word in one text, that a list entry can tell apart.
_MOST = np.iinfo(np.int16).max

_LISTS = "bucket int, block long, words string, texts array<int>, doc array<short>, times array<short>, ids array<long>, bytes array<long>, known array<long>"
_SUMS = "block long, doc array<short>, tokens array<long>, ids array<long>, bytes array<long>, known array<long>"


def lowered(text: str) -> str:
    """Composed and in lower case, letter by letter (a final sigma is a sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def word_spans(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of letters, one digit, or a run of other symbols.

    A short ending after an apostrophe is a word of its own.  White space parts words.
    """
    kind, n = code_points()[0][code], len(code)
    begins = np.ones(n + 1, bool)
    begins[1:n] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    quotes = np.flatnonzero((code == ord("'")) & begins[:-1])
    for ending in ENDINGS:
        at = quotes[quotes + len(ending) < n]
        for i, letter in enumerate(ending, 1):
            at = at[code[at + i] == ord(letter)]
        begins[at + 1] = False
        begins[at + 1 + len(ending)] = True
    start = np.flatnonzero(begins[:n])
    end = np.append(start[1:], n)
    word = kind[start] != SPACE
    return start[word], end[word]


def _lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _known(tokenizer: Tokenizer, special: list[str], texts: list[str], plain: list[str]) -> np.ndarray:
    """Counts of the texts that only the tokenizer reads rightly, with special tokens or unassigned symbols; else -1."""
    code = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in plain])
    odd = set(np.searchsorted(ends, np.flatnonzero(code_points()[0][code] == UNKNOWN), "right").tolist())
    odd |= {i for i, t in enumerate(texts) if any(s in t for s in special)}
    known = np.full(len(texts), -1, np.int64)
    for i in odd:
        known[i] = len(tokenizer.encode(texts[i], add_special_tokens=False).ids)
    return known


def _word_uses(plain: list[str], buckets: int) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words by bucket, and how often each text uses them.

    Returns each word's bucket, the words, and, word by word, in how many
    texts it stands, in which, and how often there.
    """
    joined = "\n".join(plain) + "\n"
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    start, end = word_spans(code)
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in plain]), start, "right")
    number, distinct = pd.factorize(span_hashes(code, start, end, code_points()[1]))
    first = np.empty(len(distinct), np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    bucket = (distinct % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pairs, times = np.unique(place[number] * len(plain) + doc, return_counts=True)
    if times.max(initial=0) > _MOST:
        parts = -(-times // _MOST)
        pairs, times = np.repeat(pairs, parts), np.concatenate([np.diff([*range(0, t, _MOST), t]) for t in times.tolist()])
    first = first[order]
    words = [joined[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
    word, doc = np.divmod(pairs, max(1, len(plain)))
    return bucket[order], words, np.bincount(word, minlength=len(words)), doc.astype(np.int16), times.astype(np.int16)


def _frequencies(path: str, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word frequencies of blocks of texts, one row per block and bucket of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        block = TaskContext.get().partitionId() << 32
        slices = (s.slice(at, _MOST) for b in batches for s in text_slices(b, size=COUNTED) for at in range(0, len(s), _MOST))
        for rows in slices:
            texts = [t or "" for t in rows.column("text").to_pylist()]
            plain = [lowered(t) for t in texts]
            known = _known(tokenizer, special, texts, plain)
            del texts
            bucket, words, spread, doc, times = _word_uses([t if k < 0 else "" for t, k in zip(plain, known, strict=True)], buckets)
            # One bucket also carries the rows themselves.
            own = block % buckets
            used = np.union1d(bucket, [own])
            begin = np.searchsorted(bucket, used)
            end = np.searchsorted(bucket, used, "right")
            reach = np.concatenate([[0], np.cumsum(spread)])
            mine = np.where(used == own, len(rows), 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used, pa.int32()),
                    pa.array(np.full(len(used), block), pa.int64()),
                    pa.array(["\n".join(words[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.string()),
                    _lists(spread.astype(np.int32), end - begin),
                    _lists(doc, reach[end] - reach[begin]),
                    _lists(times, reach[end] - reach[begin]),
                    _lists(rows.column("doc_id"), mine),
                    _lists(pc.fill_null(pc.binary_length(rows.column("text")), 0).cast(pa.int64()), mine),
                    _lists(np.maximum(known, 0), mine),
                ],
                ["bucket", "block", "words", "texts", "doc", "times", "ids", "bytes", "known"],
            )
            block += 1

    return count


def _values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and how many each row has."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def _piece_sums(path: str) -> Callable[[pa.Table], pa.Table]:
    """Cut each distinct word of a bucket into pieces once and add up the pieces of every document."""

    def add(lists: pa.Table) -> pa.Table:
        spread, each = _values(lists["texts"])
        spelled = lists["words"].filter(pa.array(each > 0))
        words = pc.list_flatten(pc.split_pattern(spelled, "\n")).combine_chunks().dictionary_encode()
        tokenizer = Tokenizer.from_file(path)
        # One by one: encoding in batches starts threads, whose memory stays with the worker.
        pieces = (len(tokenizer.encode(w.as_py(), add_special_tokens=False)) for w in words.dictionary)
        counts = np.fromiter(pieces, np.int64, len(words.dictionary))
        tokens = np.repeat(counts[words.indices.to_numpy()], spread) * _values(lists["times"])[0]
        doc, listed = _values(lists["doc"])
        pairs, which = np.unique(np.repeat(np.arange(len(lists)) << 16, listed) | doc, return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, which, tokens)
        sizes = np.bincount(pairs >> 16, minlength=len(lists))
        doc_lists, sum_lists = _lists((pairs & 0xFFFF).astype(np.int16), sizes), _lists(sums, sizes)
        return pa.table([lists["block"], doc_lists, sum_lists, lists["ids"], lists["bytes"], lists["known"]], ["block", "doc", "tokens", "ids", "bytes", "known"])

    return add


def _totals(sums: pa.Table) -> pa.Table:
    """Add up all buckets of one block of documents."""
    tokens = _values(sums["known"])[0].copy()
    np.add.at(tokens, _values(sums["doc"])[0], _values(sums["tokens"])[0])
    ids, sizes = (pc.list_flatten(sums[c]).combine_chunks() for c in ("ids", "bytes"))
    return pa.table([ids, sizes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs`` (doc_id long, text).

    ``tokenizer`` is the path, on every executor, of a word-level BPE in the
    tokenizers library's format that lowers case and drops white space.
    Counts are those of its ``encode`` without added special tokens; special
    strings inside a text count as one token each.  Null and empty texts
    count 0; rows that share a doc_id are counted apart.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lists = docs.mapInArrow(_frequencies(tokenizer, 1 + size // GROUPED), _LISTS)
    sums = lists.groupBy("bucket").applyInArrow(_piece_sums(tokenizer), _SUMS)
    return sums.groupBy("block").applyInArrow(_totals, "doc_id long, n_bytes long, n_tokens long")
