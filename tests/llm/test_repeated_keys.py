"""Tests for single-stage and multi-stage key shuffles against reference counts."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fitloom.llm.frames import select_keyed_texts
from fitloom.llm.repeated_keys import (
    FREQUENT,
    KeyOccurrences,
    _MultiStageShuffle,
    _OccurrenceBlock,
    _unpack_messages,
    find_repeated_keys,
)
from fitloom.llm.words import mix64
from tests.llm.corpora import make_corpus_df


@pytest.mark.parametrize(("fan_out", "hops"), [(100, 1), (10, 2), (5, 3)])
def test_counts_match_reference_for_any_number_of_shuffle_stages(
    spark, capsys, fan_out, hops
):
    def extract_keys(batch):
        texts = [text.split() for text in batch["text"].to_pylist()]
        occurrences = [
            (row, int(word), pos)
            for row, words in enumerate(texts)
            for pos, word in enumerate(words)
        ]
        rows, keys, positions = np.array(occurrences, np.int64).reshape(-1, 3).T.copy()
        return KeyOccurrences(rows, keys, mix64(keys.view(np.uint64)), positions)

    random, hot_threshold = Random(0), 6
    doc_keys = [
        [random.randrange(random.choice([1, 150, 3000])) for _ in range(row % 40)]
        for row in range(200)
    ]
    key_counts = Counter(key for keys in doc_keys for key in keys)
    expected = {
        (
            row,
            pos,
            key,
            key_counts[key] if key_counts[key] < hot_threshold else FREQUENT,
        )
        for row, keys in enumerate(doc_keys)
        for pos, key in enumerate(keys)
        if key_counts[key] > 1
    }
    texts_df = select_keyed_texts(
        make_corpus_df(
            spark,
            [(row, " ".join(map(str, keys))) for row, keys in enumerate(doc_keys)],
            8,
        )
    )
    block_size = hot_threshold * fan_out
    result_df = find_repeated_keys(
        texts_df,
        extract_keys,
        100 * block_size,
        ["notes", "keys", "counts"],
        block_size,
        fan_out,
    )
    actual = [
        (row.doc_id, *entry)
        for row in result_df.collect()
        for entry in zip(row.notes, row["keys"], row.counts)
    ]
    assert sorted(actual) == sorted(expected)
    result_df.select("*").explain()
    assert capsys.readouterr().out.count("FlatMapGroupsInArrow") >= 2 * hops


def test_intermediate_stage_balances_blocks_and_routes_independently_of_input_order():
    """Key 0 is a third of all occurrences. Key 1 is below each initial sender's skew threshold but would fill several blocks."""
    random = np.random.default_rng(0)
    fan_out = 16
    block_size = 256
    hot_threshold = 16
    shuffle = _MultiStageShuffle(None, [], fan_out**2, fan_out, block_size)

    def send(sender):
        keys = np.concatenate(
            [
                np.repeat([0, 1], [block_size // 3, hot_threshold - 1]),
                random.integers(2, 2**62, block_size),
            ]
        )[:block_size]
        row_keys = random.integers(2**62, size=(2, 32))
        rows = np.sort(random.integers(32, size=block_size))
        random.shuffle(keys)
        fields = {
            "keys": keys,
            "notes": np.arange(block_size),
            "counts": np.ones(block_size, np.int32),
            "targets": keys % fan_out**2,
        }
        return shuffle.spread_and_forward(
            _OccurrenceBlock(sender, row_keys, rows, fields), fan_out**2
        )

    def to_blocks(batches):
        table = pa.Table.from_batches(batches)
        return [
            _unpack_messages(table.filter(pc.field("block") == block_id))
            for block_id in table["block"].unique()
        ]

    def index_by_sender(blocks):
        return {
            block.sender: sorted(
                zip(*block.row_keys[:, block.rows], *block.fields.values())
            )
            for block in blocks
        }

    sent = [send(sender) for sender in range(fan_out**2)]
    in_order, in_reverse = (
        [shuffle.spread_and_forward(block, fan_out) for block in to_blocks(batches)]
        for batches in (sent, sent[::-1])
    )
    assert max(map(len, sent + in_order)) <= fan_out
    assert (
        max(len(block.rows) for block in to_blocks(sent) + to_blocks(in_order))
        < 3 * block_size
    )
    assert index_by_sender(to_blocks(in_order)) == index_by_sender(
        to_blocks(in_reverse)
    )
