"""FM-index (Ferragina and Manzini, 2000), built within a task over one shard of the corpus."""

from __future__ import annotations

import numpy as np


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class _WaveletTree:
    """A wavelet tree stored level by level, branching on the least significant bit first.

    This sorts the leaves by symbol, so a root-to-leaf traversal yields the number of smaller symbols
    plus the symbol's rank, which is one step of backward search (the LF mapping).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end with a unique zero sentinel."""
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 8)
    prefix_len = 63 // bit_width
    padded = np.append(symbols, np.zeros(prefix_len, np.int64))
    keys = sum(
        padded[shift : shift + size] << bit_width * (prefix_len - 1 - shift)
        for shift in range(prefix_len)
    )
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[positions] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys, prefix_len = (
            ranks[suffixes] * size + ranks[suffixes + prefix_len],
            2 * prefix_len,
        )
    return suffix_array


class FMIndex:
    """Phrase search index over positive integer symbols. Stores neither the text nor the full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._size, self._largest = len(text), text.max()
        self._preceding = _WaveletTree(text[suffix_array - 1])
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range of each phrase ``symbols[start : start + length]``, using backward search."""
        ranges = np.tile([[0], [self._size]], len(starts))
        active, match_len = np.arange(len(starts)), 0
        while len(active):
            match_len += 1
            symbol = symbols[starts[active] + lengths[active] - match_len]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            ranges[:, active] = (
                self._preceding.sorted_rank(ranges[:, active], symbol) * in_alphabet
            )
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > match_len)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each index row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
