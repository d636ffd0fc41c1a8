"""Executor-side caching wrapper around a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from fitloom.llm.words import WHITESPACE, Words

ID_TYPE = np.dtype("<u4")

# A plain word is a stem of Latin-1 letters followed by an optional suffix of these punctuation marks.
_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
_MARKS = ".,;:!?)"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_MARKS}]*$"

_MEMORY_BYTES, _MEMORY_CHUNKS = 32 << 20, 64
# Limit the batch size because each tokenizer call uses well over 100 bytes per token.
_ENCODE_BATCH_WORDS = 256


class _WordCache:
    """Cache of token ids per word, backed by Arrow arrays, which use a fifth of the memory of a dict."""

    def __init__(self, encode_fn: Callable[[list[bytes]], Iterator[bytes]]):
        self._encode_new = encode_fn
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def look_up(self, words: pa.Array) -> pa.Array:
        distinct = words.cast(pa.binary()).dictionary_encode()
        query_indices = pc.index_in(self._known["word"], distinct.dictionary)
        hit_indices = query_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct.dictionary)), hit_indices)
        new_words = distinct.dictionary.take(miss_indices)
        new_ids = pa.array(list(self._encode_new(new_words.to_pylist())), pa.binary())
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(query_indices.is_valid()).chunks, new_ids]
        )

        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        if self._known["word"].num_chunks > _MEMORY_CHUNKS:
            self._known = self._known.combine_chunks()
        while self._known.nbytes > _MEMORY_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            self._known = self._known.slice(0, self._known.num_rows * 3 // 4)
        return ids.cast(pa.large_binary()).take(
            np.argsort(np.append(hit_indices, miss_indices))[distinct.indices]
        )


class Encoder:
    """Encode texts to the same ids as the underlying tokenizer, without adding special tokens, truncating or padding.

    Words repeat often, and many tokenizers encode them independently of context. If probing shows that the
    tokenizer splits on whitespace and discards it, words are encoded once and cached. If it also folds case and
    splits off punctuation, variants of a plain word share one stem, which is passed directly to the tokenizer's
    model. This is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special_strings = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._stems, self._words = _WordCache(self._encode_stems), _WordCache(
            self._encode_words
        )
        self._model_letters = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        self.by_words = self._drops_white_space()
        self.by_stems = self.by_words and self._shares_stems()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text produces an empty array."""
        if not self.by_words:
            return [
                np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()
            ]
        words = Words(texts)
        vocabulary, word_indices = words.vocabulary()
        _, offsets, data = (
            self._encode_vocabulary(vocabulary).take(word_indices).buffers()
        )
        boundaries = (
            np.frombuffer(offsets, np.int64)[words.firsts] // ID_TYPE.itemsize
        ).tolist()
        ids = np.frombuffer(data, ID_TYPE, boundaries[-1])
        return [ids[start:stop] for start, stop in zip(boundaries, boundaries[1:])]

    def encode_with_offsets(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _drops_white_space(self) -> bool:
        samples = [
            "a",
            "The",
            "'s",
            "12",
            "3",
            "?!",
            ".",
            "\u0301e",
            "Σ",
            "字",
            "字",
            *self.special_strings,
        ]
        expected_ids = list(
            chain.from_iterable(
                self._ids(word) for sample in samples for word in sample.split()
            )
        )
        return all(
            not self._ids(sep) and self._ids(sep.join(samples)) == expected_ids
            for sep in WHITESPACE.decode()
        )

    def _as_model_input(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _shares_stems(self) -> bool:
        if any(set(token) <= set(_LETTERS + _MARKS) for token in self.special_strings):
            return False
        stems = [*_LETTERS, _LETTERS, "The", "McDonald"]
        return all(
            self._ids(stem + suffix)
            == [*np.frombuffer(ids, ID_TYPE), *self._ids(suffix)]
            for stem, ids in zip(
                stems, self._encode_stems([stem.encode().lower() for stem in stems])
            )
            for suffix in ("", *_MARKS, _MARKS)
        )

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.view(pa.large_string())
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self.by_stems
        )
        plain_words = words.filter(is_plain)
        stem_ids = self._stems.look_up(
            pc.ascii_lower(pc.ascii_rtrim(plain_words, _MARKS))
        )
        suffix_ids = self._words.look_up(pc.utf8_ltrim(plain_words, _LETTERS))
        other_ids = self._words.look_up(words.filter(~is_plain))
        plain_ids = pc.binary_join_element_wise(
            stem_ids, suffix_ids, pa.scalar(b"", pa.large_binary())
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_stems(self, stems: list[bytes]) -> Iterator[bytes]:
        tokenize = self.tokenizer.model.tokenize
        char_map = self._model_letters
        for stem in stems:
            yield array(
                "I", [token.id for token in tokenize(stem.decode().translate(char_map))]
            ).tobytes()

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for batch in batched(
            (word.decode(errors="replace") for word in words), _ENCODE_BATCH_WORDS
        ):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            boundaries = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            ).tolist()
            yield from (
                ids[start:stop] for start, stop in zip(boundaries, boundaries[1:])
            )
