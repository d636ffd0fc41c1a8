"""A SentencePiece model inside a task."""

from __future__ import annotations

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fitloom.llm.encoder import ID_TYPE


class SentencePieceEncoding(NamedTuple):
    """A text's tokens, with the two look-ups that an encoding of the ``tokenizers`` library offers."""

    ids: list[int]
    spans: list[tuple[int, int]]
    pretokens: list[int]

    def token_to_chars(self, token: int) -> tuple[int, int]:
        return self.spans[token]

    def token_to_word(self, token: int) -> int:
        return self.pretokens[token]


class SentencePieceEncoder:
    """Gives the library's ids for whole texts, without begin and end tokens.

    SentencePiece has no pre-tokenizer, but its vocabulary implies one: no token can cross between two characters
    that no piece holds side by side, nor the edge of a character that the vocabulary lacks.
    """

    # The library treats the strings of its control tokens as ordinary text.
    special_strings = ()

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        fallbacks = {
            token
            for token in ids
            if self.processor.is_byte(token) or self.processor.is_unknown(token)
        }
        self._pieces = [
            "" if token in fallbacks else self.processor.id_to_piece(token)
            for token in ids
        ]
        self._joinable = {
            first + second
            for piece in self._pieces
            for first, second in pairwise(piece)
        }

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        return [
            np.array(self.processor.encode(text or ""), ID_TYPE)
            for text in texts.to_pylist()
        ]

    def encode_with_offsets(self, text: str) -> SentencePieceEncoding:
        encoded = self.processor.encode_as_offset_mapping(text)
        ids, spans = encoded["ids"], encoded["offsets"]
        # Of the tokens that spell one character, all but the last have an empty span.
        splits = (
            start < stop
            and self._pieces[before][-1:] + self._pieces[after][:1]
            not in self._joinable
            for (before, after), (start, stop) in zip(pairwise(ids), spans)
        )
        return SentencePieceEncoding(ids, spans, list(accumulate(splits, initial=0)))
