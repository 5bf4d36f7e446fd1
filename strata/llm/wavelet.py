"""Wavelet matrix: counts of any symbol before any position, in a few bits per symbol."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class WaveletMatrix:
    """Symbols below ``2 ** bits``, kept as one bit row per binary digit, highest first.

    After each digit the symbols move: those with a zero go first, those with a one
    after them, both in their old order. So a prefix stays a range at every level, and
    counting the ones before its ends narrows it to the positions of one symbol.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.length = bits, len(symbols)
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        for digit in reversed(range(bits)):
            ones = (symbols >> digit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, "<u8")
            packed.view(np.uint8)[: (len(symbols) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((packed, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(packed[at >> 6] & below)

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position."""
        at, start = np.asarray(at, np.int64), np.zeros(1, np.int64)
        for digit, (packed, before, zeros) in zip(reversed(range(self.bits)), self.rows, strict=True):
            ones, skipped = self._ones(packed, before, at), self._ones(packed, before, start)
            at, start = (zeros + ones, zeros + skipped) if symbol >> digit & 1 else (at - ones, start - skipped)
        return at - start

    def count(self, symbols: Iterable[int], at: np.ndarray) -> np.ndarray:
        """How many of ``symbols`` stand before each position."""
        return sum(self.rank(s, at) for s in symbols)

    def locate(self, symbols: Iterable[int], wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first position from ``low`` to ``high`` with at least ``wanted`` of ``symbols`` before it."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            enough = self.count(symbols, middle) >= wanted
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low
