"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence capacity.

Documents are hash-partitioned into shards, which is the only shuffle. A task tokenises a shard and streams its
pieces through a bounded-space best-fit bin packer. Each batch is packed in descending length order, so short
pieces fill the gaps. Sharding depends only on the data, so packing is deterministic across file layouts and retries.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.encoder import ID_TYPE
from fitloom.llm.frames import get_shuffle_partitions, total_text_bytes
from fitloom.llm.tokenizer_files import load_encoder, broadcast_tokenizer
from fitloom.llm.words import split_text_batches

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
# A task buffers one batch of pieces at a time and flushes it when either limit is reached.
_STRETCH_TOKENS = 1 << 23
_STRETCH_PIECES = 1 << 17


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class BestFitPacker:
    """Online best-fit bin packer with at most ``limit`` open bins. Bit ``f`` of a bitset marks a bin with ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_with: defaultdict[int, deque[int]] = defaultdict(deque)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest bin that fits it, or open a new one. Return the bin id and the offset in it."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            self._bins_with[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._open += 1
        if self._open > self._limit:
            self._take(_lowest_set_bit(self._free_spaces))
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._bins_with[free_space].popleft()
        if not self._bins_with[free_space]:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 512,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and pack the result into sequences of at most ``capacity`` tokens.

    Only longer documents are split, into pieces of ``capacity`` tokens plus a remainder. Each shard keeps at most
    ``open_bins`` sequences open at a time; when that limit is exceeded, the fullest is closed.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0). Other columns are dropped.

    A null or empty text yields only ``end_id``. Every row is packed, even if its id is null or duplicated. Pieces of
    equal length are packed in ``doc_id`` order. Empty input returns an empty result.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("The capacity and the number of open bins must be positive.")
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    n_shards = max(1, math.ceil(total_text_bytes(documents) / shard_bytes))
    row_hash = F.xxhash64("doc_id", "text")
    sharded = documents.select(
        F.pmod(row_hash, F.lit(n_shards)).cast("int").alias("shard"), "doc_id", "text"
    )
    partitioned = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(documents)), "shard"
    )
    pack = partial(_pack_shards, definition, end_id, capacity, open_bins)
    return partitioned.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        pack, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with the concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _pack_shards(
    definition: Broadcast,
    end_id: int,
    capacity: int,
    open_bins: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, shard_pieces in groupby(
        _tokenize_and_split(definition, end_id, capacity, batches),
        key=lambda pair: pair[0],
    ):
        packer = BestFitPacker(capacity, open_bins)
        for batch in _batch_pieces(piece for _, piece in shard_pieces):
            batch.sort(key=lambda piece: -piece.length)
            bin_ids, offsets = np.array(
                [packer.place(piece.length) for piece in batch]
            ).T
            yield pa.record_batch(
                [*map(list, zip(*batch)), (shard << 32) + bin_ids, offsets],
                _PIECE_SCHEMA,
            )


def _tokenize_and_split(
    definition: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, _Piece]]:
    eos_token = np.array([end_id], ID_TYPE)
    for batch in split_text_batches(batches):
        encoded = load_encoder(*definition.value).encode(batch["text"])
        for shard, doc_id, ids in zip(
            batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), encoded
        ):
            doc_tokens = np.concatenate([ids, eos_token])
            for piece_index, start in enumerate(range(0, len(doc_tokens), capacity)):
                piece_tokens = doc_tokens[start : start + capacity]
                yield shard, _Piece(
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )


def _batch_pieces(pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
    batch, n_tokens = [], 0
    for piece in pieces:
        if n_tokens >= _STRETCH_TOKENS or len(batch) >= _STRETCH_PIECES:
            yield batch
            batch, n_tokens = [], 0
        batch.append(piece)
        n_tokens += piece.length
    yield batch
