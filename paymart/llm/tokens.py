"""Token ids of text columns, encoding each distinct word of a task once."""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from paymart.llm.words import mix, span_hashes

#: How the tokenizer splits text into words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
LETTER, NUMBER, SPACE, OTHER, UNKNOWN = range(5)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_KNOWN_WORDS = 1_000_000


@cache
def code_points() -> tuple[np.ndarray, np.ndarray]:
    """Kind and hash value of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    kind = np.fromiter((UNKNOWN if (c := unicodedata.category(chr(i))) == "Cn" else kinds.get(c[0], OTHER) for i in range(sys.maxunicode + 1)), np.uint8)
    kind[_SPACES] = SPACE
    return kind, mix(np.arange(1, sys.maxunicode + 2, dtype=np.uint64))


class Encoder:
    """Encodes like the tokenizer stored in ``folder`` as byte_bpe_50k.

    Words are told apart by their hash, so that only new ones are encoded;
    the memory of known words is bounded and starts afresh when it is full.
    Texts with the special token or unassigned code points go through the
    tokenizer itself.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self._line = ranks[b"\n"]
        self._forget()

    def _forget(self) -> None:
        self._slot: dict[int, int] = {}
        self._ids = [np.zeros(1, np.uint32)]  # slot 0 is the end of a document: id 0
        self._length = [np.ones(1, np.int64)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by id 0, and where each text begins (and the last ends)."""
        joined = "".join(texts)
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        start, end, odd = _word_spans(code, ends)
        number, distinct = pd.factorize(span_hashes(code, start, end, code_points()[1]))
        if len(self._slot) > _KNOWN_WORDS:
            self._forget()
        slot = np.fromiter(map(self._slot.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slot < 0)
        if len(new):
            place = np.empty(len(distinct), np.int64)
            place[number] = np.arange(len(number))
            spans = zip(start[place[new]].tolist(), end[place[new]].tolist(), strict=True)
            slot[new] = self._learn(distinct[new].tolist(), [joined[a:b] for a, b in spans])
        slots = np.insert(slot[number], np.searchsorted(end, ends, "right"), 0)
        ids, lengths = np.concatenate(self._ids), np.concatenate(self._length)
        self._ids, self._length = [ids], [lengths]
        before = np.cumsum(lengths) - lengths
        each = lengths[slots]
        to = np.cumsum(each)
        out = ids[np.repeat(before[slots] - to + each, each) + np.arange(to[-1] if len(to) else 0)]
        bounds = np.concatenate([[0], to[np.flatnonzero(slots == 0)]])
        special = [i for i, t in enumerate(texts) if SPECIAL in t] if SPECIAL in joined else []
        again = sorted({*special, *np.searchsorted(ends, odd, "right").tolist()})
        return self._replace(texts, again, out, bounds) if again else (out, bounds)

    def _learn(self, hashes: list[int], words: list[str]) -> np.ndarray:
        """Encode new words, all in one text with a line break after each, and return their slots."""
        blank = [i for i, w in enumerate(words) if w.isspace()]
        alone = [np.array(self._words.encode_ordinary(words[i]), np.uint32) for i in blank]
        for i in blank:
            words[i] = "a"
        ids = np.array(self._words.encode_ordinary("\n".join(words)), np.uint32)
        line = np.flatnonzero(ids == self._line)
        parts = np.diff(np.concatenate([[-1], line, [len(ids)]])) - 1
        slots = np.arange(len(words)) + sum(map(len, self._length))
        slots[blank] = slots[-1] + 1 + np.arange(len(blank))
        self._slot.update(zip(hashes, slots.tolist(), strict=True))
        self._ids += [np.delete(ids, line), *alone]
        self._length += [parts, np.array([len(x) for x in alone], np.int64)]
        return slots

    def _replace(self, texts: list[str], which: list[int], ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in which:
            parts[i] = np.array([*self._full.encode(texts[i], add_special_tokens=False).ids, 0], np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _word_spans(code: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of ``PATTERN`` begin and end, and places with unassigned code points.

    A word is a run of one kind.  One plain blank before a run belongs to
    it, other white space is a word up to there, and short endings after an
    apostrophe stand alone.
    """
    kind = code_points()[0][code]
    n = len(code)
    begins = np.ones(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    begins[ends[ends < n]] = True
    text_start = np.zeros(n + 1, bool)
    text_start[0] = text_start[ends] = True
    # The last white space before a word is cut off; a plain blank joins the word.
    last = np.flatnonzero((kind == SPACE) & begins[1:] & ~text_start[1:])
    begins[last] = True
    begins[last[code[last] == 0x20] + 1] = False
    quote = np.flatnonzero((code == 0x27) & begins[:-1] & begins[1:] & ~text_start[1:])
    for ending in ENDINGS:
        at = quote[quote + len(ending) < n]
        for i, letter in enumerate(ending, 1):
            at = at[(code[at + i] == ord(letter)) & ~text_start[at + i]]
        begins[at + 1] = False
        begins[at + 1 + len(ending)] = True
    start = np.flatnonzero(begins[:n])
    return start, np.append(start[1:], n) if n else start, np.flatnonzero(kind == UNKNOWN)
