"""Test token counting and packing against the tokenizer library's output for unchunked text."""

from collections import defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from fitloom.llm.token_counts import count_tokens, encode_in_chunks
from fitloom.llm.tokenizer_files import load_encoder
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_rows,
    make_corpus_df,
    sorted_rows,
    random_words,
    read_rows,
    tokenizer_path,
    with_conflicting_columns,
)

JSON_TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Synthetic fragments that tokenize differently when split at a chunk boundary.
TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\u00a0",
        "\x1c",
        "the",
        "Tokenisation",
        "it's",
        "'ll",
        "'",
        "r",
        "e",
        "!!",
    ),
    *(
        "<|endoftext|>",
        "<|",
        "|>",
        "2024",
        "e\u0301",
        "\u0301",
        "İ",
        "Σ",
        "字",
        "🙂",
        "\u1100\u1161",
    ),
    *("a" * 70, " " * 70, ".", ",", ")", "ÉÀ", "ß", "J\u030c", "<|ENDOFTEXT|>"),
]
fuzzed_texts = st.integers(0, 10**6).map(
    lambda seed: "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 300))
)


@cache
def encoder(name="word_bpe_49k.json"):
    path = Path(tokenizer_path(name))
    return load_encoder(path.suffix, path.read_bytes())


@cache
def library_ids(text, name="word_bpe_49k.json"):
    if name == SENTENCEPIECE_MODEL:
        return encoder(name).processor.encode(text or "")
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [*JSON_TOKENIZERS, SENTENCEPIECE_MODEL])
@settings(max_examples=300, deadline=None, database=None)
@given(fuzzed_texts, st.integers(1, 80), st.integers(0, 60))
def test_chunked_encoding_matches_full_text_encoding(name, text, overlap, extra_chars):
    chunks = encode_in_chunks(encoder(name), text, 2 * overlap + extra_chars, overlap)
    assert [token for chunk in chunks for token in chunk] == library_ids(text, name)


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.one_of(st.none(), st.text(), fuzzed_texts), max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    encoded = encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [
        library_ids(text, name) for text in texts
    ]
    assert encoder(name).by_words == encoder(name).by_stems == name.startswith("word")


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("fitloom.llm.encoder._MEMORY_BYTES", 500)
    rng = Random(0)
    for _ in range(20):
        text = "".join(rng.choices("abcD1.  ", k=500))
        assert encoder().encode(pa.array([text]))[0].tolist() == library_ids(text)


@pytest.mark.parametrize("name", [*JSON_TOKENIZERS, SENTENCEPIECE_MODEL])
def test_chunks_grow_only_around_oversized_words(name):
    text = "some plain words " * 200 + "x" * 3000 + " and more words" * 200
    chunks = list(encode_in_chunks(encoder(name), text, 400, 80))
    assert [token for chunk in chunks for token in chunk] == library_ids(text, name)
    assert len(chunks) > 12
    assert sorted(map(len, chunks))[-3] < 100


def test_counts_tokens_across_multiple_slices(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    counts_df = count_tokens(
        make_corpus_df(spark, rows, 1), tokenizer_path(), chunk_chars=4000
    )
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == {
        key: len(library_ids(text)) for key, text in rows
    }


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_corpus_df(spark, []), tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", SENTENCEPIECE_MODEL])
def test_count_tokens_handles_edge_case_rows(spark, name):
    rows = edge_case_rows()
    counts_df = count_tokens(
        with_conflicting_columns(make_corpus_df(spark, rows)), tokenizer_path(name)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text, name)))
        for doc_id, text in rows
    ]
    assert sorted_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sorted_rows(expected)
    assert_extra_columns_preserved(counts_df.filter("doc_id = 4"))
    assert count_tokens(make_corpus_df(spark, []), tokenizer_path()).isEmpty()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_packer_matches_naive_best_fit(lengths, max_open_bins):
    packer = BestFitPacker(20, max_open_bins)
    open_bins = []
    n_bins = 0
    for length in lengths:
        if candidates := [entry for entry in open_bins if entry[1] + length <= 20]:
            open_bins.remove(best_bin := max(candidates, key=lambda entry: entry[1]))
        else:
            best_bin, n_bins = (n_bins, 0), n_bins + 1
        assert packer.place(length) == best_bin
        if best_bin[1] + length < 20:
            open_bins.append((best_bin[0], best_bin[1] + length))
        if len(open_bins) > max_open_bins:
            open_bins.remove(max(open_bins, key=lambda entry: entry[1]))


def validate_packed_sequences(segments, rows, capacity, name="word_bpe_49k.json"):
    """Assert that segments match the tokenized rows and are contiguous, then return token IDs by sequence."""
    expected = []
    for doc_id, text in rows:
        ids = np.array([*library_ids(text, name), 1], "<u4")
        for segment_idx, start in enumerate(range(0, len(ids), capacity)):
            segment_tokens = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    segment_idx,
                    start,
                    len(segment_tokens),
                    segment_tokens.tobytes(),
                )
            )
    assert sorted_rows(
        (*segment[:4], bytes(segment.ids)) for segment in segments
    ) == sorted_rows(expected)
    sequences = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            len(sequences[segment.sequence_id])
            == 4 * segment.offset
            <= 4 * (capacity - segment.length)
        )
        sequences[segment.sequence_id] += segment.ids
    return sequences


def test_packing_is_near_optimal(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    sequences = validate_packed_sequences(
        pack_documents(make_corpus_df(spark, rows), tokenizer_path(), 1).collect(),
        rows,
        4096,
    )
    assert len(sequences) <= 1.01 * sum(map(len, sequences.values())) / (4 * 4096)


def test_sharded_packing_is_partition_independent_and_assembles_into_sequences(spark):
    rng = Random(2)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40))))
        for doc_id in range(300)
    ]
    packed_df, other_df = (
        pack_documents(make_corpus_df(spark, rows, n), tokenizer_path(), 1, 64, 4, 2000)
        for n in (1, 5)
    )
    segments = packed_df.collect()
    assert sorted_rows(segments) == sorted_rows(other_df.collect())
    assert dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    ) == validate_packed_sequences(segments, rows, 64)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", SENTENCEPIECE_MODEL])
def test_packing_handles_edge_case_rows(spark, name):
    rows = edge_case_rows()
    packed_df = pack_documents(
        with_conflicting_columns(make_corpus_df(spark, rows)), tokenizer_path(name), 1
    )
    validate_packed_sequences(packed_df.collect(), rows, 4096, name)
    assert pack_documents(make_corpus_df(spark, []), tokenizer_path(), 1).isEmpty()
