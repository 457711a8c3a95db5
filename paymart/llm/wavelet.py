"""An FM-index over integer sequences: pattern counts by backward search in a wavelet matrix."""

from __future__ import annotations

import numpy as np

#: Suffixes are ordered by this many symbols, so patterns may have as many.
DEPTH = 32


class PackedBits:
    """Bits with the number of ones before each block of 64."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.blocks)
        self.before = (np.cumsum(ones) - ones).astype(np.int64)

    def ones(self, upto: np.ndarray) -> np.ndarray:
        block = upto >> 6
        below = (np.uint64(1) << (upto & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class FmIndex:
    """The Burrows-Wheeler transform of ``text`` (whole numbers from 0) as one bit vector per binary digit."""

    def __init__(self, text: np.ndarray) -> None:
        self.order = self._suffixes(text)
        last = text[self.order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1))])
        self.digits = max(1, int(text.max(initial=0)).bit_length())
        self.levels: list[tuple[PackedBits, int]] = []
        for digit in range(self.digits - 1, -1, -1):
            bits = (last >> digit) & 1
            self.levels.append((PackedBits(bits), int(len(bits) - bits.sum())))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        symbols = np.arange(len(self.first) - 1)
        self.base = np.zeros(len(symbols), np.int64)
        self.base = self._walk(symbols, np.zeros(len(symbols), np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffixes by their first ``DEPTH`` symbols, doubling the compared length."""
        rank, length = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while length < DEPTH:
            after = np.zeros(len(rank), np.int64)
            after[:-length] = rank[length:] + 1
            key = rank * (len(rank) + 2 + int(text.max(initial=0))) + after
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            length *= 2
        return order

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for (bits, zeros), digit in zip(self.levels, range(self.digits - 1, -1, -1), strict=True):
            ones = bits.ones(at)
            at = np.where((symbol >> digit) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with one more symbol in front."""
        start = self.first[symbol] - self.base[symbol]
        return start + self._walk(symbol, low), start + self._walk(symbol, high)

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which patterns text[start : start + length] occur more than once, and their suffix ranges.

        A pattern is given up as soon as an ending of it occurs only once.
        """
        left = np.arange(len(starts))
        symbol = text[starts + length - 1]
        low, high = self.first[symbol], self.first[symbol + 1]
        for back in range(length - 2, -1, -1):
            many = high - low > 1
            left, low, high = left[many], low[many], high[many]
            low, high = self.extend(text[starts[left] + back], low, high)
        many = high - low > 1
        return left[many], low[many], high[many]
