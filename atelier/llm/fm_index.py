"""A compressed full-text index over words: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts its ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class FmIndex:
    """Finds where sequences of up to ``length`` words occur in a text of whole numbers.

    Symbols are 1 and up. Suffixes are ordered by their first ``length`` words, which is all
    that patterns no longer than that can tell apart. ``order`` has the suffixes in that
    order and ``kind`` numbers each position's first ``length`` words, equal for equal ones.
    """

    def __init__(self, text: np.ndarray, length: int) -> None:
        self.length = length
        kind, width = text.astype(np.int64), 1
        while width < length:
            step = min(width, length - width)
            later = np.zeros_like(kind)
            later[: len(kind) - step] = kind[step:]
            _, kind = np.unique(kind * (kind.max(initial=0) + 1) + later, return_inverse=True)
            kind = kind.astype(np.int64) + 1
            width += step
        self.kind = kind
        self.order = np.argsort(kind, kind="stable")
        last = text[self.order - 1]  # the word before each suffix; the text's last stands for the first's
        self.symbols = int(text.max(initial=0)) + 1
        counts = np.bincount(text, minlength=self.symbols)
        self.first = np.cumsum(counts) - counts
        self.levels: list[tuple[int, _Bits, int]] = []
        for shift in range(max(self.symbols - 1, 1).bit_length() - 1, -1, -1):
            bits = (last >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bits), int(len(bits) - bits.sum())))
            last = np.concatenate((last[~bits], last[bits]))
        every = np.arange(self.symbols)
        self.base = self.first - self._down(every, np.zeros_like(every))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with ``symbol`` followed by those in rows low to high."""
        both = self._down(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        base = self.base[symbol]
        return both[: len(low)] + base, both[len(low) :] + base
