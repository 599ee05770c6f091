"""A compressed full-text index over a sequence of numbers, searched many patterns at a time."""

from __future__ import annotations

import numpy as np

BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
LANES = 1 << 13   # ends searched at once; what a step works on then fits a processor's cache


class _Bits:
    """Bits packed 64 to a word with the ones before each word, for counting ones in front of a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        return self.before.take(word) + np.bitwise_count(self.words.take(word) & BELOW.take(place & 63))


class FmIndex:
    """Finds where stretches of up to ``depth`` symbols of a text occur.

    ``text`` holds symbols from 0 on. Its suffixes are sorted by their first
    ``depth`` symbols, equal ones by place. The symbols in front of the sorted
    suffixes lie in a wavelet tree, one bit of each per level, which counts any
    symbol in front of any place. ``places`` tells where a suffix starts.
    """

    def __init__(self, text: np.ndarray, depth: int):
        # A last symbol of its own keeps matches from running over the end into the start.
        self.text = np.append(text.astype(np.int64) + 1, 0)
        size = len(self.text)
        rank, reach = self.text, 1
        while reach < depth:
            later = np.zeros(size, np.int64)
            later[:size - reach] = rank[reach:] + 1
            rank = np.unique(rank * (later.max(initial=0) + 1) + later, return_inverse=True)[1]
            reach *= 2
        self.places = np.argsort(rank, kind="stable").astype(np.int32)
        kinds = int(self.text.max(initial=0)) + 1
        self.first = np.append(0, np.cumsum(np.bincount(self.text, minlength=kinds)))
        row = self.text[self.places - 1]
        # Level by level, zeros go before ones; a symbol's occurrences end up together.
        self.levels: list[_Bits] = []
        for level in reversed(range(max(1, (kinds - 1).bit_length()))):
            bits = (row >> level & 1).astype(bool)
            self.levels.append(_Bits(bits))
            row = np.concatenate([row[~bits], row[bits]])
        self.start = np.searchsorted(self._mirrored(row), self._mirrored(np.arange(kinds)))

    def _mirrored(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols with their bits in reverse, the order that the last level leaves them in."""
        out = np.zeros(len(symbols), np.int64)
        for level in range(len(self.levels)):
            out = out << 1 | symbols >> level & 1
        return out

    def _count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a place of the sorted order."""
        for depth, bits in enumerate(self.levels):
            ones = bits.ones(place)
            one = (symbol >> (len(self.levels) - 1 - depth) & 1).astype(bool)
            place = np.where(one, ones + bits.zeros, place - ones)
        return place - self.start[symbol]

    def matches(self, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of the text against itself, up to ``longest`` symbols.

        For each end, how many symbols before it also occur elsewhere in the
        text, and the bounds of the suffixes that start with them. Backward
        search takes one more symbol at a time, for many ends at once, and
        drops an end when only its own occurrence is left.
        """
        parts = [self._matches(ends[at:at + LANES], longest) for at in range(0, len(ends), LANES)]
        return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (ends, ends, ends)

    def _matches(self, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        alive = np.arange(len(ends))
        for back in range(1, longest + 1):
            symbol = self.text[ends[alive] - back]
            bounds = self._count(np.concatenate([symbol, symbol]), np.concatenate([low[alive], high[alive]]))
            bounds = bounds.reshape(2, -1) + self.first[symbol]
            more = bounds[1] - bounds[0] > 1
            alive, bounds = alive[more], bounds[:, more]
            low[alive], high[alive] = bounds
            length[alive] = back
        return length, low, high

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place among the suffixes of each range; ranges are equal or apart."""
        starts, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(starts), np.int64)
        ends[which] = high
        bounds = np.column_stack([starts, ends]).ravel()
        least = np.minimum.reduceat(np.append(self.places, len(self.text)), bounds)[::2] if len(bounds) else starts
        return least[which]
