"""Vectorized word splitting, hashing and span removal for batches of texts within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.matrices import configure_allocator

# Word separator bytes: either ASCII whitespace or all non-alphanumeric ASCII.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Maximum bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 2 << 20

REMOVAL_FIELDS = "n_words long, n_removed long, spans array<struct<start long, stop long>>, kept_text string"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _HASH_MULTIPLIER + second)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` entries by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + size - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by row index. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def read_uint64(
    content: bytes, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each offset as a little-endian uint64. ``content`` must end in seven padding bytes."""
    return (
        np.ndarray(len(content) - 7, "<u8", content, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words."""

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.content = b" ".join([b"", *encoded, b" " * 7])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self._spelling = self.content.lower() if fold_case else self.content
        in_word = np.frombuffer(
            self.content.translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        # Text t contains the word indices firsts[t] .. firsts[t + 1] - 1.
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def owners(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the text index of each word in ``positions``, or of every word if omitted."""
        if positions is None:
            return np.repeat(np.arange(len(self.counts)), self.counts)
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - length + 1, 0))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct byte strings and each word's dictionary index."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.content)))
        buffers = [None, offsets, pa.py_buffer(self._spelling)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        sizes = self.stops - self.starts
        hashes = mix64(read_uint64(self._spelling, self.starts, sizes))
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        block_hashes = mix64(
            read_uint64(
                self._spelling,
                self.starts[word_indices] + offsets,
                sizes[word_indices] - offsets,
            )
        )
        np.add.at(
            hashes, word_indices, combine_hashes(block_hashes, offsets.view(np.uint64))
        )
        return combine_hashes(hashes, sizes.view(np.uint64))

    def positions(self, offsets: pa.ListArray) -> np.ndarray:
        """Convert per-text lists of word offsets to batch-level word indices."""
        return (
            np.repeat(self.firsts[:-1], offsets.value_lengths().fill_null(0))
            + offsets.flatten().to_numpy()
        )

    def remove(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Merge overlapping or adjacent word ranges, remove them, and return ``REMOVAL_FIELDS`` for each text.

        ``kept_text`` is null for unchanged texts to avoid serializing them back to the JVM.
        """
        order = np.argsort(starts)
        starts = starts[order]
        stops = np.maximum.accumulate(stops[order])
        text_indices = self.owners(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > stops[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        text_indices = text_indices[is_span_start]

        clean_texts: list[bytes | None] = [None] * len(self.counts)
        byte_spans = zip(
            text_indices.tolist(),
            self.starts[starts].tolist(),
            self.stops[stops - 1].tolist(),
        )
        for text_index, text_spans in groupby(byte_spans, key=lambda span: span[0]):
            span_offsets = [offset for span in text_spans for offset in span[1:]]
            offsets = [
                self.text_starts[text_index],
                *span_offsets,
                self.text_starts[text_index + 1] - 1,
            ]
            clean_texts[text_index] = b"".join(
                self.content[start:stop]
                for start, stop in zip(offsets[0::2], offsets[1::2])
            )
        spans = to_struct_array(
            {
                "start": starts - self.firsts[text_indices],
                "stop": stops - self.firsts[text_indices],
            }
        )
        return {
            "n_words": self.counts,
            "n_removed": np.bincount(
                text_indices, stops - starts, len(clean_texts)
            ).astype(np.int64),
            "spans": to_list_array(text_indices, spans, len(clean_texts)),
            "kept_text": pa.array(clean_texts, pa.binary()).view(pa.string()),
        }


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        consumed_bytes = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(
                np.searchsorted(end_offsets, consumed_bytes + slice_bytes, side="right")
            ),
        )
        yield start, stop - start
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound downstream memory use."""
    configure_allocator()
    for batch in batches:
        for start, n_rows in _slice_bounds(batch["text"], slice_bytes):
            yield batch.slice(start, n_rows)


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_columns)`` to slices of the ``text`` column, returning one value per row."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        configure_allocator()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, n_rows in _slice_bounds(columns[0], slice_bytes):
                yield func(*(column.slice(start, n_rows) for column in columns))

    apply.__name__ = getattr(func, "func", func).__name__
    return F.arrow_udf(apply, result_type)(F.col("text"), *extra_columns)
