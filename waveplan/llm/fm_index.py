"""A compressed full-text index over a sequence of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with a count of ones before any place: one bit each, and a number for every 64."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little")
        self._words = packed.view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype="i8")]).astype("i4")

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        low = (np.uint64(1) << (places & 63).astype("u8")) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & low)


class WaveletMatrix:
    """Counts how often a symbol stands before a place: one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self._levels.append((bit, BitVector(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` end up among equal symbols; less the same for place 0, this is the count."""
        for bit, vector, zeros in self._levels:
            ones = vector.ones_before(places)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols (a power of two) in ``text``, numbers from 0 on."""

    def __init__(self, text: np.ndarray, depth: int):
        ranks = text.astype("i8")
        length = 1
        while length < depth:  # ranks of the next `length` symbols give those of twice as many
            after = np.concatenate([ranks[length:] + 1, np.zeros(min(length, len(ranks)), "i8")])
            _, ranks = np.unique(ranks * (len(text) + int(text.max(initial=0)) + 2) + after, return_inverse=True)
            length *= 2
        self.places = np.argsort(ranks, kind="stable")
        count = int(text.max(initial=0)) + 1
        self._first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=count))])
        self._before = WaveletMatrix(text[self.places - 1], max(1, (count - 1).bit_length()))
        self._origin = self._before.descend(np.arange(count), np.zeros(count, "i8"))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``, the range of ``places`` at which it stands."""
        low, high = np.zeros(len(patterns), "i8"), np.full(len(patterns), len(self.places))
        for symbols in patterns.T[::-1]:
            start = self._first[symbols] - self._origin[symbols]
            low = start + self._before.descend(symbols, low)
            high = start + self._before.descend(symbols, high)
        return low, high
