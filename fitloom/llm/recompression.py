"""Recompression (Jeż, 2015): a locally consistent parse that gives equal passages equal symbols at any position.

Two steps alternate. Run compression replaces every maximal run of a symbol with a new symbol. Pair compression
partitions the symbols into left and right sets, and merges every left symbol with a right symbol that follows it.
A symbol's name is the hash of its content and its side is one bit derived from that name, so all tasks agree on
both without sharing a dictionary.

Near a window's boundaries the parse depends on the surrounding context. Each symbol therefore tracks the range of
windows to which it is interior, meaning that the window's words alone determine it. Equal windows have equal
interior symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from fitloom.llm.words import combine_hashes, mix64


class Symbols(NamedTuple):
    """Symbols as parallel arrays. Each spans ``words`` words and is interior to windows ``earliest`` to ``latest``."""

    names: np.ndarray
    words: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(field[indices] for field in self))


def select_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the longest interior symbol of each sliding window as its anchor, based only on the window's content.

    Returns the names of the symbol occurrences and, for each window, the index of its anchor in that array. A window
    with no interior run or pair, such as a single word repeated throughout, is anchored at its first word.
    """
    n_words = len(hashes)
    # Sparse table: entry [level, start] holds the best candidate for the 2 ** level windows beginning at start.
    table = np.zeros((window.bit_length(), n_words), np.int64)
    table[0] = np.arange(n_words)
    names, n_symbols = [hashes], n_words
    for symbols in interior_symbols(hashes, window):
        priority = np.minimum(symbols.words, 2**14 - 1).astype(np.int64) << 16 | (
            symbols.names >> 48
        ).view(np.int64)
        candidates = priority << 33 | np.arange(n_symbols, n_symbols + len(priority))
        level = np.frexp(symbols.latest - symbols.earliest + 1)[1].astype(np.int64) - 1
        np.maximum.at(table.reshape(-1), level * n_words + symbols.earliest, candidates)
        np.maximum.at(
            table.reshape(-1),
            level * n_words + symbols.latest + 1 - (1 << level),
            candidates,
        )
        names.append(symbols.names)
        n_symbols += len(priority)
    for level in reversed(range(len(table) - 1)):
        current = table[level]
        parent = table[level + 1]
        half = 1 << level
        np.maximum(current, parent, out=current)
        np.maximum(current[half:], parent[:-half], out=current[half:])
    return np.concatenate(names), table[0] & (2**33 - 1)


def interior_symbols(hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each step's new runs and pairs that are interior to some window, until no interior symbols remain."""
    positions = np.arange(len(hashes), dtype=np.int32)
    symbols = Symbols(
        hashes,
        np.ones_like(positions),
        np.maximum(positions - window + 1, 0),
        positions,
    )
    for step in count():
        if not (symbols.earliest <= symbols.latest).any():
            return
        symbols, new_idx = (
            _compress_pairs(symbols, step) if step % 2 else _compress_runs(symbols)
        )
        yield symbols.take(
            new_idx[symbols.earliest[new_idx] <= symbols.latest[new_idx]]
        )


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge each maximal run into one symbol. It depends on both neighbours, which determine where the run ends."""
    first, last = _group_bounds(symbols.names[1:] == symbols.names[:-1])
    merged = _merge(symbols, first, last, first - 1, last + 1)
    new_idx = np.flatnonzero(last > first)
    merged.names[new_idx] = combine_hashes(
        merged.names[new_idx], (last[new_idx] - first[new_idx]).view(np.uint64)
    )
    return merged, new_idx


def _compress_pairs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. An unpaired symbol depends on the neighbour it could have been paired with."""
    is_left = mix64(symbols.names + step) >= 2**63
    first, last = _group_bounds(is_left[:-1] & ~is_left[1:])
    merged = _merge(symbols, first, last, first - ~is_left[first], last + is_left[last])
    new_idx = np.flatnonzero(last > first)
    merged.names[new_idx] = combine_hashes(
        merged.names[new_idx], symbols.names[last[new_idx]]
    )
    return merged, new_idx


def _group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.flatnonzero(np.append(~merges_with_next, True))
    return np.append(0, last[:-1] + 1), last


def _merge(
    symbols: Symbols,
    first: np.ndarray,
    last: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
) -> Symbols:
    """Merge each group ``first .. last`` into one symbol that depends on the symbols ``before .. after``."""
    word_counts = np.diff(
        np.cumsum(symbols.words, dtype=np.int32)[last], prepend=np.int32(0)
    )
    # Indices -1 and len(symbols.names) both select the appended sentinel, so their dependents are never interior.
    earliest = np.append(symbols.earliest, np.int32(2**31 - 1))[after]
    latest = np.append(symbols.latest, np.int32(-1))[before]
    return Symbols(symbols.names[first], word_counts, earliest, latest)
