"""Find the document keys, such as hashed n-grams, that occur more than once across the corpus.

A corpus has about as many keys as words. Shuffling one row per key would cost several times the size of the text,
so occurrences are batched into messages: one row of arrays per destination. They are shuffled to blocks partitioned
by key, each counted by one task, and the duplicates are shuffled back to blocks partitioned by document.

Each sender's fan-out is capped, so messages stay large at any corpus size. When there are more blocks than the
fan-out, messages pass through several shuffle stages, each of which resolves one digit of the target block id.
With the default sizes, one stage handles four billion occurrences and two handle 4,096 times as many.

Hot keys are salted to prevent skew. A task that sees a key often enough can mark it frequent locally: it notifies
the key's own block once, and spreads the remaining occurrences evenly over all the blocks it can reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.frames import ROW_KEY
from fitloom.llm.words import combine_hashes, run_starts, split_text_batches

# Sentinel count reported for hot keys, which are not counted exactly.
FREQUENT = 2**31 - 1
BLOCK_KEYS = 1 << 20
FAN_OUT = 1 << 12

_FIELD_TYPES = {
    "keys": "array<long>",
    "notes": "array<long>",
    "counts": "array<int>",
    "targets": "array<long>",
}
_SHUFFLE_FIELDS = ("keys", "notes", "counts")
_MESSAGE_HEADER_SCHEMA = (
    "block long, doc_id array<long>, text_hash array<long>, sizes array<int>"
)


class KeyOccurrences(NamedTuple):
    """Key occurrences, ordered by source row.

    ``routes`` determines a key's block and must be equal for equal keys. ``notes`` is an opaque pass-through payload.
    """

    rows: np.ndarray
    keys: np.ndarray
    routes: np.ndarray
    notes: np.ndarray


class _OccurrenceBlock(NamedTuple):
    """The occurrences held by one sender. ``rows`` gives each occurrence's index into ``row_keys``."""

    sender: int
    row_keys: np.ndarray
    rows: np.ndarray
    fields: dict[str, np.ndarray]


def find_repeated_keys(
    texts: DataFrame,
    list_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    estimated_occurrences: int,
    fields: Sequence[str],
    block_keys: int = BLOCK_KEYS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the occurrences of keys that ``list_keys`` emits more than once across ``texts``.

    ``texts`` must contain the row key and ``text``. The result has one row per row key with such occurrences, holding
    the requested ``fields`` (any of ``keys``, ``notes`` and ``counts``) as parallel arrays. A key has the same count
    wherever it is reported; with the default sizes, counts below 256 are exact for a corpus of any size.
    ``estimated_occurrences``, the approximate total number of occurrences, only determines the number of blocks.
    """
    if fan_out < 2:
        raise ValueError("A sender must reach at least two blocks.")
    min_blocks = max(
        math.ceil(estimated_occurrences / block_keys),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_stages = next(
        n_stages for n_stages in count(1) if fan_out**n_stages >= min_blocks
    )
    width = next(width for width in count(1) if width**n_stages >= min_blocks)
    shuffle = _MultiStageShuffle(list_keys, fields, width**n_stages, width, block_keys)

    def build_schema(header: str, names: Iterable[str]) -> str:
        return ", ".join([header, *(f"{name} {_FIELD_TYPES[name]}" for name in names)])

    def message_schema(names: Sequence[str], stages_left: int) -> str:
        return build_schema(
            _MESSAGE_HEADER_SCHEMA, [*names, "targets"] if stages_left > 1 else names
        )

    def map_blocks(
        messages: DataFrame,
        func: Callable[[_OccurrenceBlock], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        return messages.groupBy("block").applyInArrow(
            lambda block: pa.table(func(_unpack_messages(block))), schema
        )

    def route(
        messages: DataFrame, func: Callable[..., pa.RecordBatch], names: Sequence[str]
    ) -> DataFrame:
        for stages_left in reversed(range(1, n_stages)):
            messages = map_blocks(
                messages,
                partial(func, reach=width**stages_left),
                message_schema(names, stages_left),
            )
        return messages

    # Sort so that a retried task sees its rows in the same order and routes them deterministically.
    sent = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        shuffle.send, message_schema(_SHUFFLE_FIELDS, n_stages)
    )
    received = route(sent, shuffle.spread_and_forward, _SHUFFLE_FIELDS)
    replies = route(
        map_blocks(received, shuffle.reply, message_schema(fields, n_stages)),
        shuffle.forward,
        fields,
    )
    return map_blocks(
        replies, _to_result_batch, build_schema("doc_id long, text_hash long", fields)
    )


@dataclass(frozen=True)
class _MultiStageShuffle:
    """A shuffle in which each stage divides an occurrence's reachable ``blocks`` by ``width``, until one remains.

    In the shuffle by key, an occurrence normally has weight 1. Its weight is ``often`` if it notifies its key's
    block that the key is hot, and greater than ``often`` if its target has been salted.
    """

    list_keys: Callable[[pa.RecordBatch], KeyOccurrences]
    fields: Sequence[str]
    blocks: int
    width: int
    block_keys: int

    @property
    def often(self) -> int:
        """The hot-key threshold. With about ``width`` senders per block, one key can at most double a block's size."""
        return min(max(self.block_keys // self.width, 2), BLOCK_KEYS // FAN_OUT)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_keys, occurrences in self._loads(batches):
            counts = np.ones(len(occurrences.keys), np.int32)
            targets = occurrences.routes % self.blocks
            fields = {
                "keys": occurrences.keys,
                "notes": occurrences.notes,
                "counts": counts,
                "targets": targets,
            }
            yield self.spread_and_forward(
                _OccurrenceBlock(
                    self._homes(row_keys)[0], row_keys, occurrences.rows, fields
                ),
                self.blocks,
            )

    def spread_and_forward(self, load: _OccurrenceBlock, reach: int) -> pa.RecordBatch:
        keys = load.fields["keys"]
        counts = load.fields["counts"].copy()
        targets = load.fields["targets"].copy()
        hot_idx = np.flatnonzero(
            (_sum_weights_by_key(keys, counts) >= self.often) & (counts <= self.often)
        )
        if reach < self.blocks:
            # Messages arrive in any order, so sort to keep routing deterministic across task retries.
            sort_keys = [
                *load.row_keys[:, load.rows[hot_idx]],
                *(values[hot_idx] for values in load.fields.values()),
            ]
            hot_idx = hot_idx[np.lexsort(sort_keys[::-1])]
        salted_idx = np.delete(hot_idx, np.unique(keys[hot_idx], return_index=True)[1])
        counts[hot_idx] = self.often
        counts[salted_idx] += 1
        salts = (
            self._homes(load.row_keys)[load.rows[salted_idx]]
            + np.arange(len(salted_idx)) // self.often
        )
        targets[salted_idx] += salts % reach - targets[salted_idx] % reach
        return self.forward(
            load._replace(fields=load.fields | {"counts": counts, "targets": targets}),
            reach,
        )

    def forward(self, load: _OccurrenceBlock, reach: int) -> pa.RecordBatch:
        """Route occurrences to the block whose id has the target's leading digits and the sender's remaining digits."""
        targets = load.fields["targets"]
        next_reach = reach // self.width
        fields = {
            name: values
            for name, values in load.fields.items()
            if name != "targets" or next_reach > 1
        }
        return _pack_messages(
            targets - targets % next_reach + load.sender % next_reach,
            load.row_keys,
            load.rows,
            fields,
        )

    def reply(self, load: _OccurrenceBlock) -> pa.RecordBatch:
        counts = _sum_weights_by_key(load.fields["keys"], load.fields["counts"])
        all_fields = load.fields | {
            "counts": np.where(counts < self.often, counts, FREQUENT).astype(np.int32)
        }
        dup_idx = np.flatnonzero(counts > 1)
        rows = load.rows[dup_idx]
        fields = {name: all_fields[name][dup_idx] for name in self.fields} | {
            "targets": self._homes(load.row_keys)[rows]
        }
        return self.forward(load._replace(rows=rows, fields=fields), self.blocks)

    def _homes(self, row_keys: np.ndarray) -> np.ndarray:
        return combine_hashes(*row_keys.astype(np.uint64)).view(np.int64) % self.blocks

    def _loads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, KeyOccurrences]]:
        """Yield occurrences in chunks of about ``block_keys``, along with the row keys that their ``rows`` index."""
        slices = split_text_batches(batches)
        while True:
            row_keys, parts, n_rows, size = [], [], 0, 0
            while size < self.block_keys and (batch := next(slices, None)) is not None:
                part = self.list_keys(batch)
                row_keys.append(np.stack([batch[name].to_numpy() for name in ROW_KEY]))
                parts.append(part._replace(rows=part.rows + n_rows))
                n_rows = n_rows + len(batch)
                size = size + len(part.keys) + len(batch)
            if not parts:
                return
            yield np.hstack(row_keys), KeyOccurrences(
                *(np.concatenate(field).view(np.int64) for field in zip(*parts))
            )


def _pack_messages(
    targets: np.ndarray,
    row_keys: np.ndarray,
    rows: np.ndarray,
    fields: Mapping[str, np.ndarray],
) -> pa.RecordBatch:
    """Pack occurrences into one message per target block, with the row keys run-length encoded."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    targets, rows = targets[order], rows[order]
    message_starts = run_starts(targets)
    row_starts = run_starts(targets, rows)
    row_fields = dict(zip(ROW_KEY, row_keys[:, rows[row_starts]]))
    row_fields["sizes"] = np.diff(row_starts, append=len(rows)).astype(np.int32)
    return pa.record_batch(
        {"block": targets[message_starts]}
        | _to_list_arrays(np.searchsorted(row_starts, message_starts), row_fields)
        | _to_list_arrays(
            message_starts, {name: values[order] for name, values in fields.items()}
        )
    )


def _unpack_messages(messages: pa.Table) -> _OccurrenceBlock:
    def flatten_column(name: str) -> np.ndarray:
        return messages[name].combine_chunks().flatten().to_numpy()

    row_keys = np.stack([flatten_column(name) for name in ROW_KEY])
    rows = np.repeat(np.arange(row_keys.shape[1]), flatten_column("sizes"))
    fields = {
        name: flatten_column(name)
        for name in messages.column_names
        if name in _FIELD_TYPES
    }
    return _OccurrenceBlock(messages["block"][0].as_py(), row_keys, rows, fields)


def _to_result_batch(load: _OccurrenceBlock) -> pa.RecordBatch:
    order = np.argsort(np.argsort(np.lexsort(load.row_keys))[load.rows])
    sorted_row_keys = load.row_keys[:, load.rows[order]]
    starts = run_starts(*sorted_row_keys)
    list_arrays = _to_list_arrays(
        starts, {name: values[order] for name, values in load.fields.items()}
    )
    return pa.record_batch(dict(zip(ROW_KEY, sorted_row_keys[:, starts])) | list_arrays)


def _sum_weights_by_key(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total weight of each occurrence's key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(weights[order], starts), np.diff(starts, append=len(keys))
    )
    return totals


def _to_list_arrays(
    starts: np.ndarray, columns: Mapping[str, np.ndarray]
) -> dict[str, pa.ListArray]:
    return {
        name: pa.ListArray.from_arrays(
            np.append(starts, len(values)).astype(np.int32), values
        )
        for name, values in columns.items()
    }
