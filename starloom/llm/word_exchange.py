"""Distributed exchange clustering over the full vocabulary (Uszkoreit and Brants, 2008).

Each pass counts the classes preceding and following every word, then moves words to their best
classes using the small class bigram matrix. A word outside its initial class incurs a description
length penalty of log(number of classes), so it moves only if its contexts give evidence beyond
chance. Simultaneous moves can cancel each other's gains. When that happens, the pass is rolled back
and the fraction of move groups applied in later passes is halved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, posexplode

from starloom.llm.tasks import Columns, Workspace, map_batches, map_partition_batches
from starloom.llm.word_blocks import (
    WORD_BLOCK_SCHEMA,
    ShardLayout,
    partition_by_shard,
    unpack_blocks,
    split_large_counts,
    key_bounds,
    pack_blocks,
    sum_counts_by_code,
)
from starloom.llm.word_classes import gain_bounds, log_likelihood, move_gains
from starloom.llm.words import as_lists, counts_to_bounds, group_indices, concat_ranges

_CONTEXT_BLOCK_SCHEMA = "shard long, key binary, cell binary, n binary"
_PROFILE_BLOCK_SCHEMA = (
    f"{WORD_BLOCK_SCHEMA}, cells binary, cell binary, total binary, tally array<long>"
)
_MOVE_BLOCK_SCHEMA = (
    f"{WORD_BLOCK_SCHEMA}, best binary, ticket binary, drawn array<int>"
)

_BLOCK_PROFILES, _BLOCKS_AT_ONCE = 128, 64
_NO_TICKET = -1


@dataclass(frozen=True)
class Clustering:
    """Word class assignments and the statistics derived from them.

    Attributes:
        profiles: Blocks holding each word's initial class, current class and context counts.
        bigrams: Class bigram counts, where `[i, j]` counts class `j` following class `i`.
        moved: Number of words outside their initial class.
    """

    profiles: DataFrame
    head_classes: np.ndarray
    bigrams: np.ndarray
    class_words: np.ndarray
    moved: int

    @property
    def merit(self) -> float:
        return log_likelihood(self.bigrams) - self.moved * np.log(len(self.bigrams))

    def word_classes(self) -> DataFrame:
        """Return the `key` and `class` of each word."""
        return _get_word_classes(self.profiles)


def refine_word_classes(
    pairs: DataFrame,
    words: DataFrame,
    layout: ShardLayout,
    num_classes: int,
    max_passes: int,
    workspace: Workspace,
) -> Clustering:
    """Refine class assignments until no word gains from moving or `max_passes` is reached.

    `words` has `WORD_BLOCK_SCHEMA`, and `pairs` is the materialized output of `merge_pairs`. The
    returned profiles are valid only for the lifetime of `workspace`.
    """
    pairs = pairs.filter("shard >= 0")
    best = _build_clustering(
        pairs, workspace.save(words), layout, num_classes, workspace
    )
    fraction = 1.0
    for iteration in range(max_passes):
        moves, hash_range = workspace.save_measured(
            _propose_moves(best, iteration),
            low=F.min(array_min("drawn")),
            high=F.max(array_max("drawn")),
        )
        if hash_range["low"] is None:
            break
        threshold = hash_range["low"] + int(
            fraction * (hash_range["high"] - hash_range["low"])
        )
        candidate = _build_clustering(
            pairs, _apply_moves(moves, threshold), layout, num_classes, workspace
        )
        best, fraction = (
            (candidate, fraction)
            if candidate.merit > best.merit
            else (best, fraction / 2)
        )
    return best


def _build_clustering(
    pairs: DataFrame,
    words: DataFrame,
    layout: ShardLayout,
    num_classes: int,
    workspace: Workspace,
) -> Clustering:
    indices, assignments = (
        c.to_numpy() for c in _get_word_classes(words, layout.head).toArrow().columns
    )
    head_classes = np.zeros(layout.head, np.int16)
    head_classes[indices] = assignments
    contexts = _build_contexts(pairs, words, head_classes, layout, num_classes)
    profiles = workspace.save(_build_profiles(contexts, words, num_classes))

    num_cells = num_classes * num_classes
    shard_stats = profiles.select(posexplode("tally").alias("place", "n"))
    indices, sums = (
        c.to_numpy() for c in shard_stats.groupBy("place").sum("n").toArrow().columns
    )
    totals = np.bincount(indices, sums, num_cells + num_classes + 1).astype(float)
    class_bigrams = totals[:num_cells].reshape(num_classes, num_classes)
    return Clustering(
        profiles.drop("tally"),
        head_classes,
        class_bigrams,
        totals[num_cells:-1],
        int(totals[-1]),
    )


def _get_word_classes(words: DataFrame, key_limit: int | None = None) -> DataFrame:
    """Unpack word blocks into `key` and `class` rows, keeping only keys below `key_limit` if set."""

    def unpack(batch: pa.RecordBatch) -> Columns:
        keys, current = unpack_blocks(batch, "key", "own")
        selection = slice(None) if key_limit is None else keys < key_limit
        return [keys[selection], current[selection]]

    return map_batches(words.select("key", "own"), unpack, "key long, class short")


def _build_contexts(
    pairs: DataFrame,
    words: DataFrame,
    head_classes: np.ndarray,
    layout: ShardLayout,
    num_classes: int,
) -> DataFrame:
    """Count each word's neighbouring classes, encoded as the context cells of `move_gains`."""
    head_broadcast = pairs.sparkSession.sparkContext.broadcast(head_classes)
    bits = (2 * num_classes).bit_length()

    def count_contexts(pair_blocks: pa.Table, word_blocks: pa.Table) -> pa.Table:
        pair_keys, left, right, counts = unpack_blocks(
            pair_blocks.sort_by("part"), "key", "left", "right", "n"
        )
        left = left.astype(np.int64)
        right = right.astype(np.int64)
        keys, current = unpack_blocks(word_blocks, "key", "own")
        # A class ID of -1 means that the word's class is stored on another shard.
        class_ids = head_broadcast.value.take(pair_keys, mode="clip")
        tail_idx = np.flatnonzero(pair_keys >= layout.head)
        indices = (
            pc.index_in(pair_keys[tail_idx], pa.array(keys)).fill_null(-1).to_numpy()
        )
        class_ids[tail_idx] = np.append(current, -1)[indices]

        before = class_ids[left]
        after = class_ids[right]
        is_self_loop = left == right
        after[is_self_loop], before[is_self_loop] = 2 * num_classes, -1
        valid_idx = np.flatnonzero(np.append(after, before) >= 0)
        codes = np.append(left << bits | after, right << bits | num_classes + before)
        codes, counts = split_large_counts(
            *sum_counts_by_code(codes[valid_idx], np.append(counts, counts)[valid_idx])
        )
        word = codes >> bits
        cell = codes & ((1 << bits) - 1)
        return pa.table(
            partition_by_shard(
                layout.of(pair_keys)[word], key=pair_keys[word], cell=cell, n=counts
            )
        )

    return (
        pairs.groupBy("shard")
        .cogroup(_group_by_shard(words))
        .applyInArrow(count_contexts, _CONTEXT_BLOCK_SCHEMA)
    )


def _build_profiles(
    contexts: DataFrame, words: DataFrame, num_classes: int
) -> DataFrame:
    """Aggregate context counts per word, storing its number of distinct contexts in `cells`.

    The `tally` column of each shard's first block holds that shard's statistics: class bigram
    counts, words per class, and the number of moved words.
    """
    bits = (2 * num_classes).bit_length()

    def aggregate_contexts(context_blocks: pa.Table, word_blocks: pa.Table) -> pa.Table:
        keys, initial, current = unpack_blocks(word_blocks, "key", "start", "own")
        keys, first_idx = np.unique(keys, return_index=True)
        initial = initial[first_idx]
        current = current[first_idx]
        word, cell, counts = unpack_blocks(context_blocks, "key", "cell", "n")
        word = pc.index_in(word, pa.array(keys)).to_numpy().astype(np.int64)
        codes, totals = sum_counts_by_code(word << bits | cell, counts)
        word = codes >> bits
        cell = codes & ((1 << bits) - 1)
        sizes = np.bincount(word, minlength=len(keys))

        left_class = current[word].astype(np.int64)
        right_class = np.where(cell == 2 * num_classes, left_class, cell)
        successor_idx = np.flatnonzero(right_class < num_classes)
        class_bigrams = np.zeros(num_classes * num_classes, np.int64)
        np.add.at(
            class_bigrams,
            (left_class * num_classes + right_class)[successor_idx],
            totals[successor_idx],
        )
        shard_stats = np.hstack(
            [
                class_bigrams,
                np.bincount(current, minlength=num_classes),
                (current != initial).sum(),
            ]
        )

        bounds = np.append(np.arange(0, len(keys), _BLOCK_PROFILES), len(keys))
        return pa.table(
            {
                "shard": np.full(len(bounds) - 1, word_blocks["shard"][0].as_py()),
                **pack_blocks(
                    bounds, key=keys, start=initial, own=current, cells=sizes
                ),
                **pack_blocks(counts_to_bounds(sizes)[bounds], cell=cell, total=totals),
                "tally": as_lists(
                    shard_stats, np.where(bounds > 0, len(shard_stats), 0)
                ),
            }
        )

    return (
        contexts.groupBy("shard")
        .cogroup(_group_by_shard(words))
        .applyInArrow(aggregate_contexts, _PROFILE_BLOCK_SCHEMA)
    )


def _propose_moves(clustering: Clustering, seed: int) -> DataFrame:
    """Return word blocks with the `best` class and a sampling hash (`ticket`) for improving moves.

    Words with the same source class, target class and most frequent context form a move group and
    share a hash. Sampling by hash therefore separates dissimilar words that target the same class.
    """
    class_bigrams = clustering.bigrams
    multiplier = np.random.default_rng(seed).integers(1 << 64, dtype=np.uint64) | 1
    penalty = np.log(len(class_bigrams))
    num_cells = 2 * len(class_bigrams) + 1

    def may_improve(initial, current, sizes, cell, counts) -> np.ndarray:
        rows = np.arange(len(current))
        upper_bounds = gain_bounds(
            class_bigrams, current, group_indices(sizes), cell, counts
        )
        upper_bounds[rows, initial] += penalty
        upper_bounds[rows, current] = upper_bounds[:, 0] = -np.inf
        return upper_bounds[rows, upper_bounds.argmax(axis=1)] > penalty * (
            current == initial
        )

    def select_best_moves(
        initial, current, sizes, cell, counts
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(current))
        gains = move_gains(class_bigrams, current, group_indices(sizes), cell, counts)
        gains[rows, initial] += penalty
        # Round so that floating-point summation order does not break ties between classes.
        gains = gains.round(4)
        best = 1 + gains[:, 1:].argmax(axis=1)
        top_context = (
            np.maximum.reduceat(counts * num_cells + cell, counts_to_bounds(sizes)[:-1])
            % num_cells
        )
        group_ids = (best * len(class_bigrams) + current) * num_cells + top_context
        hashes = (group_ids.view(np.uint64) * multiplier >> 33).astype(np.int32)
        return best, np.where(
            gains[rows, best] > gains[rows, current], hashes, _NO_TICKET
        )

    def propose_for_batch(batch: pa.RecordBatch) -> Columns:
        columns = unpack_blocks(batch, *batch.schema.names[1:])
        keys, initial, current, sizes, cell, counts = (
            column.astype(np.int64) for column in columns
        )
        best = current.copy()
        hashes = np.full(len(keys), _NO_TICKET, np.int32)
        rows = np.flatnonzero(
            may_improve(initial, current, sizes, cell, counts) & (keys > 0)
        )
        if len(rows):
            cell_idx = concat_ranges(counts_to_bounds(sizes)[rows], sizes[rows])
            best[rows], hashes[rows] = select_best_moves(
                initial[rows],
                current[rows],
                sizes[rows],
                cell[cell_idx],
                counts[cell_idx],
            )
        bounds = key_bounds(batch)
        move_idx = np.flatnonzero(hashes != _NO_TICKET)
        block_hashes = as_lists(hashes[move_idx], np.searchsorted(move_idx, bounds))
        return [
            *batch.columns[:4],
            *pack_blocks(bounds, best=best, ticket=hashes).values(),
            block_hashes,
        ]

    return map_partition_batches(
        clustering.profiles,
        lambda batches: map(propose_for_batch, _slice_batches(batches)),
        _MOVE_BLOCK_SCHEMA,
    )


def _apply_moves(moves: DataFrame, threshold: int) -> DataFrame:
    """Apply moves whose sampling hash is at most `threshold` and return the updated word blocks."""

    def apply_to_batch(batch: pa.RecordBatch) -> Columns:
        current, best, hashes = unpack_blocks(batch, "own", "best", "ticket")
        current = np.where(
            (hashes != _NO_TICKET) & (hashes <= threshold), best, current
        )
        return [
            *batch.columns[:3],
            *pack_blocks(key_bounds(batch), own=current).values(),
        ]

    return map_batches(moves.drop("drawn"), apply_to_batch, WORD_BLOCK_SCHEMA)


def _group_by_shard(words: DataFrame):
    """Group by shard, re-aliasing columns so the same DataFrame can be grouped twice in a plan."""
    return words.select(*(col(name).alias(name) for name in words.columns)).groupBy(
        "shard"
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BLOCKS_AT_ONCE):
            yield batch.slice(offset, _BLOCKS_AT_ONCE)


def _flatten_columns(
    blocks: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    return [pc.list_flatten(blocks[name]).to_numpy() for name in names]


def _sum_by_pair(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Group by `(first, second)` and sum `counts`."""
    table = pa.table({"first": first, "second": second, "n": counts})
    sums = table.group_by(["first", "second"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return [sums[name].to_numpy() for name in ("first", "second", "n_sum")]
