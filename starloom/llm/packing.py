"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import compress
from pathlib import Path
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from starloom.llm.chunks import ChunkCache
from starloom.llm.documents import doc_id, sanitize_text
from starloom.llm.tasks import Columns, Workspace, map_batches, map_partition_batches
from starloom.llm.words import as_bytes, counts_to_bounds, group_indices, concat_ranges

# Token ids are stored as bytes: unsigned 32-bit integers, little-endian.
TOKEN_ID_DTYPE = "<u4"

# Latin, Greek and Cyrillic letters. A byte-level tokenizer treats a run of them as one word.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x482)])))
_WORD = re.compile(f" ?[{_LETTERS}]+")
_WORDS_PER_CALL = 256


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row into pieces with `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_token_id` is appended to each document. Only documents longer than `capacity` are split:
    the first piece holds the remainder and the rest are full. The tokenizer must be a byte-level
    BPE. A null or empty text yields only the EOS token. Every row is encoded, so document ids may
    be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _LazyTokenizer(tokenizer_path)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = broadcast_tokenizer.value.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_token_id)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_idx = group_indices(piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer(counts_to_bounds(lengths) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        serialized_ids = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
        return [
            batch["doc_id"].take(row_idx),
            piece_idx,
            ends - lengths,
            lengths,
            serialized_ids,
        ]

    return map_batches(
        docs.select(doc_id(), sanitize_text()),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = 4096,
    pieces_per_lane: int = 32_768,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    `length` must be between 1 and `capacity`. Full pieces are already complete sequences and skip
    the shuffle. The rest are hash-partitioned (`lane`), and each partition is streamed through
    `OpenBins`. Pieces are sorted so that a long one directly precedes those that would fill its
    remaining space, which packs as tightly as best-fit decreasing with few open bins. Ties are
    broken by stored row order, so task retries are deterministic. Other columns are preserved;
    existing `sequence_id` and `offset` columns are replaced.
    """
    payload = pieces.drop("sequence_id", "offset")
    stored, metrics = Workspace(pieces.sparkSession).save_measured(
        payload.select(
            monotonically_increasing_id().alias("number"),
            col("length").cast("long"),
            struct("*").alias("row"),
        ),
        short=count_if(col("length") < capacity),
        unfit=count("*") - count_if(col("length").between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_partition_id = bins = None
        for batch in batches:
            assignments = []
            columns = (batch[name].to_pylist() for name in ("lane", "number", "length"))
            for partition_id, row_id, length in zip(*columns, strict=True):
                if partition_id != current_partition_id:
                    current_partition_id = partition_id
                    bins = OpenBins(capacity, open_bins)
                assignments.append(bins.place(length, row_id))
            yield [batch["row"], *np.array(assignments).T]

    num_partitions = max(1, -(-metrics["short"] // pieces_per_lane))
    length = col("length")
    sorted_pieces = (
        stored.filter(length < capacity)
        .withColumn("lane", pmod(xxhash64("number"), lit(num_partitions)))
        .repartitionById(num_partitions, col("lane").cast("int"))
        .sortWithinPartitions(
            "lane", -least(length, capacity - length), -length, "number"
        )
    )
    row_schema = ", ".join(f"`{name}`: {dtype}" for name, dtype in payload.dtypes)
    packed = map_partition_batches(
        sorted_pieces,
        pack_partition,
        f"row struct<{row_schema}>, sequence_id long, offset long",
    )
    full_pieces = stored.filter(length == capacity).select("row", "number", lit(0))
    return packed.union(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and piece start `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["offset"].alias("offsets"),
    )


def ids_checksum() -> Column:
    """Return the CRC-32 of a piece's or sequence's token ids, so readers can verify them."""
    return crc32("ids").alias("ids_crc32")


class OpenBins:
    """Best-fit bin packer with at most `limit` open bins. Exceeding it closes the fullest bin.

    Bit `n` of a bitmask is set while some bin has exactly `n` free slots, so the best fit for a
    piece is the lowest set bit at or above its length.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._free_spaces = 0
        self._open = 0

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Place a piece and return its bin id and offset, opening `new_bin_id` if no bin fits."""
        free_space = self._tightest(length)
        bin_id, free_space = (
            (self._take(free_space), free_space)
            if free_space
            else (new_bin_id, self._capacity)
        )
        if free_space > length:
            self._by_free_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._open += 1
        if self._open > self._limit:
            self._take(self._tightest(1))
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        """Return the smallest free space of at least `length` in any open bin, or 0 if none."""
        fit_mask = self._free_spaces >> length
        return length + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else 0

    def _take(self, free_space: int) -> int:
        bin_ids = self._by_free_space[free_space]
        if len(bin_ids) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bin_ids.pop()


class _LazyTokenizer:
    """A serialized tokenizer that is loaded lazily, once per Python worker."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        if tokenizer.normalizer or not (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves its input unchanged"
            )

    @cached_property
    def encode(self) -> ChunkCache:
        # Default to single-threaded tokenization, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode_chunks(chunks: list[str]) -> list[bytes]:
            return [
                pack(f"<{len(encoding)}I", *encoding.ids)
                for start in range(0, len(chunks), 1024)
                for encoding in tokenizer.encode_batch_fast(
                    chunks[start : start + 1024], add_special_tokens=False
                )
            ]

        if not _WordEncoder.fits(tokenizer):
            return ChunkCache(encode_chunks, TOKEN_ID_DTYPE)
        encode_words = _WordEncoder(tokenizer)

        def encode_with_fast_path(chunks: list[str]) -> list[bytes]:
            word_mask = [_WORD.fullmatch(chunk) is not None for chunk in chunks]
            encoded_words = iter(encode_words(list(compress(chunks, word_mask))))
            encoded_non_words = iter(
                encode_chunks(
                    [c for c, is_word in zip(chunks, word_mask) if not is_word]
                )
            )
            return [
                next(encoded_words if is_word else encoded_non_words)
                for is_word in word_mask
            ]

        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = "".join(
            char for char in f"{punctuation}\n" if char not in added_token_chars
        )
        return ChunkCache(encode_with_fast_path, TOKEN_ID_DTYPE, marks=delimiters)


class _WordEncoder:
    """Encode many words in one tokenizer call, then split the token ids by byte length.

    The setup overhead per text is several times the cost of the BPE merges for one word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = CharDelimiterSplit("\n")
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in f" {_LETTERS}"
        }
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @staticmethod
    def fits(tokenizer: Tokenizer) -> bool:
        """Check whether a word's tokens cover exactly its bytes, regardless of context."""
        model = tokenizer.model
        word_chars = {*_LETTERS, " "}
        return (
            isinstance(model, BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and not tokenizer.pre_tokenizer.add_prefix_space
            and all(
                model.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or {*token.content} <= word_chars
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def __call__(self, words: list[str]) -> np.ndarray:
        """Return each word's token ids, serialized as bytes."""
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            lines = "\n".join(words[start : start + _WORDS_PER_CALL]).translate(
                self._spelling
            )
            ids += self._tokenizer.encode_batch_fast([lines], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, TOKEN_ID_DTYPE)
        byte_lengths = pc.binary_length(pa.array(words, pa.large_string())).to_numpy()
        bounds = np.searchsorted(
            counts_to_bounds(self._token_bytes[ids]), counts_to_bounds(byte_lengths)
        )
        return as_bytes(ids, bounds, TOKEN_ID_DTYPE).to_numpy(zero_copy_only=False)
