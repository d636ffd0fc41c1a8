"""Compute exact token counts in bounded memory for documents of any length.

Encoding needs on the order of a hundred bytes per character, so long texts are encoded in overlapping chunks.
Tokenization is unreliable near a chunk's edges. Token offsets in the overlap are used to find a stable boundary
where both chunks are correct, and the tokens are spliced there. The overlap is doubled until one is found.

Why the boundary is stable: tokens never cross pre-tokenizer splits, and the pre-tokenizer scans from left to
right. The left chunk is therefore correct up to the splits affected by its truncation. The right chunk is
correct from any split it shares with the full text onward. So both chunks must have the same IDs and offsets for
the two complete pre-tokens around the boundary, which must be further from both edges than the longest special token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import with_derived_columns
from fitloom.llm.tokenizer_files import AnyEncoder, load_encoder, broadcast_tokenizer
from fitloom.llm.words import map_texts

# Maximum number of characters a split pattern may look ahead, e.g. for the contractions 're and 'll.
_LOOKAHEAD = 4


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, using a ``.json`` or ``.model`` tokenizer.

    No special tokens are added; any that appear in the text get the tokenizer's default handling. Texts of up
    to ``chunk_chars`` characters are encoded as one chunk. Chunk and overlap sizes do not affect the result.

    Null texts have zero bytes and zero tokens. Rows are processed independently without a shuffle, so IDs
    may be null or duplicated. Empty input returns an empty result.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk.")
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    token_count = map_texts(
        partial(_count_batch_tokens, definition, chunk_chars, overlap_chars), "long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return with_derived_columns(
        documents,
        token_count,
        lambda n_tokens: {"n_bytes": n_bytes, "n_tokens": n_tokens},
    )


def _count_batch_tokens(
    definition: Broadcast, chunk_chars: int, overlap_chars: int, texts: pa.Array
) -> pa.Array:
    encoder = load_encoder(*definition.value)
    needs_chunking = pc.utf8_length(texts).fill_null(0).to_numpy() > chunk_chars
    counts = np.zeros(len(texts), np.int64)
    counts[~needs_chunking] = [
        len(ids) for ids in encoder.encode(texts.filter(~needs_chunking))
    ]
    for row in np.flatnonzero(needs_chunking):
        counts[row] = sum(
            map(
                len,
                encode_in_chunks(
                    encoder, texts[row].as_py(), chunk_chars, overlap_chars
                ),
            )
        )
    return pa.array(counts)


class _Chunk:
    """The tokens of ``text[start:stop]``."""

    def __init__(self, encoder: AnyEncoder, text: str, start: int, stop: int):
        self.start = start
        self.stop = min(stop, len(text))
        self._encoding = encoder.encode_with_offsets(text[start:stop])
        self.ids = self._encoding.ids

    def span(self, token: int) -> tuple[int, int]:
        """Return a token's character offsets in the full text."""
        start, stop = self._encoding.token_to_chars(token)
        return self.start + start, self.start + stop

    def boundaries(self, tokens: list[int]) -> dict[tuple, int]:
        """Map each pair of adjacent complete pre-tokens in ``tokens``, keyed by IDs and spans, to the second's start index."""
        pretokens = [
            list(group)
            for _, group in groupby(tokens, key=self._encoding.token_to_word)
        ][1:-1]
        return {
            (
                len(before),
                *((self.ids[token], self.span(token)) for token in before + after),
            ): after[0]
            for before, after in pairwise(pretokens)
            if self.span(before[-1])[1] <= self.span(after[0])[0]
        }


def encode_in_chunks(
    encoder: AnyEncoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token IDs of the full text chunk by chunk, without duplicating tokens in the overlaps."""
    margin = max(map(len, encoder.special_strings), default=0) + _LOOKAHEAD
    left = _Chunk(encoder, text, 0, chunk_chars)
    emit_start = 0
    overlap = overlap_chars
    while left.stop < len(text):
        right = _Chunk(
            encoder, text, left.stop - overlap, left.stop + chunk_chars - overlap_chars
        )
        if boundary := _find_stable_boundary(left, right, margin):
            yield left.ids[emit_start : boundary[0]]
            left = right
            emit_start = boundary[1]
            overlap = overlap_chars
        else:
            left = _Chunk(encoder, text, left.start, left.stop + overlap)
            overlap = 2 * overlap
    yield left.ids[emit_start:]


def _find_stable_boundary(
    left: _Chunk, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk of a boundary where both agree, or None if there is none."""
    tail = takewhile(
        lambda token: left.span(token)[0] >= right.start + margin,
        reversed(range(len(left.ids))),
    )
    head = takewhile(
        lambda token: right.span(token)[1] <= left.stop - margin, range(len(right.ids))
    )
    left_boundaries = left.boundaries(sorted(tail))
    right_boundaries = right.boundaries(list(head))
    return next(
        (
            (token, right_boundaries[context])
            for context, token in left_boundaries.items()
            if context in right_boundaries
        ),
        None,
    )
