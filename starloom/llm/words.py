"""Whitespace tokenization for Spark columns and Arrow batches, with flat array helpers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from xxhash import xxh3_64_intdigest

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray) -> Words:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), counts_to_bounds(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of sliding `size`-word windows and the window count per text.

        Windows do not cross text boundaries.
        """
        counts = np.maximum(self.lengths - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a signed hash of the `size`-gram starting at each position, zero-padding the end."""
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for shift in range(size):
        shifted = hashes[shift:]
        ngram_hashes[: len(shifted)] += shifted
        ngram_hashes *= _ODD_MULTIPLIER
    return (ngram_hashes ^ (ngram_hashes >> np.uint64(32))).view(np.int64)


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[starts[i], starts[i] + counts[i])` into one array."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    lengths = pc.list_value_length(lists).to_numpy()
    return np.split(lists.flatten().to_numpy(), counts_to_bounds(lengths)[1:-1])


def as_bytes(
    values: np.ndarray, bounds: np.ndarray, dtype: DTypeLike
) -> pa.BinaryArray:
    """Split `values` like `as_lists`, serializing each slice as the raw bytes of a `dtype` array."""
    values = np.ascontiguousarray(values, dtype)
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_bytes(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `as_bytes` into its original values and bounds."""
    bounds = (
        counts_to_bounds(pc.binary_length(column).to_numpy())
        // np.dtype(dtype).itemsize
    )
    if not bounds[-1]:
        return np.empty(0, dtype), bounds
    combined = pa.concat_arrays(
        column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    )
    return np.frombuffer(combined.buffers()[2], dtype, bounds[-1]), bounds
