"""Sharding and block serialization of words and bigram counts.

Words are identified by integer keys. A *head* word's key is its index in a bounded vocabulary whose
class assignments are broadcast. Tail words have larger keys, and their classes are stored only on
their own shards. Each bigram is assigned to its rarer word's shard to avoid skew from frequent words.

Data is shuffled in blocks: rows with a `shard` ID and a small binary-encoded array per column.
Spark copies binary values in bulk, whereas it converts array columns element by element.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.words import as_bytes, from_bytes

# Element dtype of each packed column.
_COLUMN_DTYPES = {
    **dict.fromkeys(("key", "next_key", "total"), np.int64),
    **dict.fromkeys(("left", "right", "ticket"), np.int32),
    **dict.fromkeys(("start", "own", "best", "cells", "cell"), np.int16),
    "n": np.uint16,
}

PAIR_BLOCK_SCHEMA = "shard long, key binary, next_key binary, n binary"
WORD_BLOCK_SCHEMA = "shard long, key binary, start binary, own binary"
# `left` and `right` index into the shard's keys, concatenated in `part` order.
_MERGED_BLOCK_SCHEMA = (
    "shard long, part long, key binary, left binary, right binary, n binary"
)

_BLOCK_ROWS = 1024
_COUNT_BITS = 16
_MAX_COUNT = (1 << _COUNT_BITS) - 1

Blocks = dict[str, pa.Array | np.ndarray]


@dataclass(frozen=True)
class ShardLayout:
    """Shard count and head vocabulary size. Key 0 is the text boundary token."""

    count: int
    head: int

    def of(self, keys: np.ndarray) -> np.ndarray:
        return (keys % self.count).astype(np.min_scalar_type(self.count))

    def pair_blocks(
        self, keys: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Blocks:
        """Count and shard bigrams given as indices into `keys`.

        A bigram of two tail words is replicated to both words' shards.
        """
        left, right, counts = _sum_pair_counts(
            left, right, np.ones(len(left), np.uint16)
        )
        shard_ids = self.of(keys)
        is_tail = keys >= self.head
        key = keys[left]
        next_key = keys[right]
        shard = shard_ids[left]
        next_shard = shard_ids[right]
        target_shard = np.where(key > next_key, shard, next_shard)
        replicated = np.flatnonzero(
            is_tail[left] & is_tail[right] & (shard != next_shard)
        )
        target_shard[replicated] = shard[replicated]
        pairs = {"key": key, "next_key": next_key, "n": counts}
        pairs = {
            name: np.append(column, column[replicated])
            for name, column in pairs.items()
        }
        return partition_by_shard(
            np.append(target_shard, next_shard[replicated]), **pairs
        )

    def cell_blocks(self, cell_counts: np.ndarray) -> Blocks:
        """Encode a count array as `PAIR_BLOCK_SCHEMA` blocks.

        Negative shard IDs let these counts be aggregated alongside the bigrams.
        """
        cells = np.flatnonzero(cell_counts)
        cells, counts = split_large_counts(cells, cell_counts[cells])
        blocks = partition_by_shard(
            self.of(cells), key=cells, next_key=np.zeros_like(cells), n=counts
        )
        return blocks | {"shard": -1 - blocks["shard"]}


def merge_pairs(pairs: DataFrame) -> DataFrame:
    """Sum `PAIR_BLOCK_SCHEMA` blocks per shard, dictionary-encoding the word keys once for reuse."""

    def merge_shard(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        key, next_key, counts = unpack_blocks(blocks, "key", "next_key", "n")
        if shard < 0:
            key, counts = split_large_counts(*sum_counts_by_code(key, counts))
            left = right = key[:0]
        else:
            encoded = pc.dictionary_encode(np.append(key, next_key))
            key = encoded.dictionary.to_numpy()
            left, right, counts = _sum_pair_counts(
                *np.split(encoded.indices.to_numpy(), 2), counts
            )
        num_parts = -(-len(counts) // _BLOCK_ROWS)
        merged = {"shard": np.full(num_parts, shard), "part": np.arange(num_parts)}
        for name, column in {
            "key": key,
            "left": left,
            "right": right,
            "n": counts,
        }.items():
            merged |= pack_blocks(
                np.arange(num_parts + 1) * len(column) // num_parts, **{name: column}
            )
        return pa.table(merged)

    return pairs.groupBy("shard").applyInArrow(merge_shard, _MERGED_BLOCK_SCHEMA)


def sum_cell_counts(merged: DataFrame, size: int) -> np.ndarray:
    """Collect the summed `cell_blocks` counts from `merge_pairs` into an array of length `size`."""
    blocks = merged.filter("shard < 0").select("key", "n").toArrow()
    return np.bincount(*unpack_blocks(blocks, "key", "n"), size).astype(float)


def partition_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> Blocks:
    """Group rows by shard ID and pack them into blocks."""
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    is_block_start = shard_ids != np.roll(shard_ids, 1)
    is_block_start[::_BLOCK_ROWS] = True
    bounds = np.append(np.flatnonzero(is_block_start), len(order))
    columns = {name: column[order] for name, column in columns.items()}
    return {
        "shard": shard_ids[is_block_start].astype(np.int64),
        **pack_blocks(bounds, **columns),
    }


def pack_blocks(bounds: np.ndarray, **columns: np.ndarray) -> Blocks:
    return {
        name: as_bytes(column, bounds, _COLUMN_DTYPES[name])
        for name, column in columns.items()
    }


def unpack_blocks(blocks: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [from_bytes(blocks[name], _COLUMN_DTYPES[name])[0] for name in names]


def key_bounds(blocks: pa.RecordBatch) -> np.ndarray:
    return from_bytes(blocks["key"], _COLUMN_DTYPES["key"])[1]


def sum_counts_by_code(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes in ascending order and the sum of the 16-bit counts for each."""
    if codes.max(initial=0) >> (63 - _COUNT_BITS):
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
    else:
        packed = np.sort(codes << _COUNT_BITS | counts)
        codes = packed >> _COUNT_BITS
        counts = packed & _MAX_COUNT
    run_ends = np.flatnonzero(codes != np.append(codes[1:], -1))
    return codes[run_ends], np.diff(
        np.cumsum(counts, dtype=np.int64)[run_ends], prepend=0
    )


def split_large_counts(
    codes: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert totals to 16-bit counts, splitting any that would overflow across repeated codes."""
    overflow = np.flatnonzero(totals > _MAX_COUNT)
    repeats = (totals[overflow] - 1) // _MAX_COUNT
    counts = np.append(
        totals.astype(np.uint16), np.full(repeats.sum(), _MAX_COUNT, np.uint16)
    )
    counts[overflow] = totals[overflow] - repeats * _MAX_COUNT
    return np.append(codes, np.repeat(codes[overflow], repeats)), counts


def _sum_pair_counts(
    left: np.ndarray, right: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    bits = int(right.max()).bit_length()
    codes, counts = split_large_counts(
        *sum_counts_by_code(left.astype(np.int64) << bits | right, counts)
    )
    return [codes >> bits, codes & ((1 << bits) - 1), counts]
