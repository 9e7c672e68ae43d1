"""Compute the exact token count of every prefix of a text for a SentencePiece BPE model.

Truncating a text changes its last tokens, so prefix counts cannot be derived from one encoding.
However, a sequence of pieces is a valid encoding if and only if each adjacent pair is the encoding
of its own text. The encoding of a prefix is therefore that of a shorter prefix plus one piece: the
only piece that ends there and can follow the shorter prefix's last piece. Dynamic programming
computes all prefix counts in a single pass.
"""

from __future__ import annotations

from array import array
from functools import cached_property, lru_cache
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from starloom.llm.chunks import ChunkCache
from starloom.llm.documents import doc_id, sanitize_text
from starloom.llm.tasks import Columns, map_batches
from starloom.llm.words import as_lists, counts_to_bounds

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Models that normalise text, drop spaces or lack byte fallback encode this differently.
_PROBE_TEXT = " Two  spaces,\ttab\nﬁ Ａ é \U0001fae8 unbelievableness "


def count_tokens(
    docs: DataFrame, model_path: str, max_tokens: int, keep_prefixes: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, `over_limit` and `chars_in_budget` for each row.

    `chars_in_budget` is the length, in code points, of the longest prefix that encodes to at most
    `max_tokens` tokens. With `keep_prefixes`, `prefix_tokens` holds the counts for the first
    1, 2, ... code points, for later use with `tokens_in_prefix` and `truncate`.

    No BOS or EOS token is added, and strings such as `</s>` are treated as plain text. Null or
    empty texts have no tokens. Texts are never truncated. Rows are processed independently, so ids
    may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    model = Path(model_path).read_bytes()
    PrefixCounter(model).require_supported()
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter(model))

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        counts, bounds = broadcast_counter.value.prefix_counts(batch["text"])
        prefix_lengths = np.diff(bounds)
        totals = np.zeros(len(prefix_lengths), np.int64)
        totals[prefix_lengths > 0] = counts[bounds[1:][prefix_lengths > 0] - 1]
        for row in np.flatnonzero(totals > max_tokens):
            within_limit = np.flatnonzero(
                counts[bounds[row] : bounds[row + 1]] <= max_tokens
            )
            prefix_lengths[row] = within_limit.max(initial=-1) + 1
        n_bytes = pc.binary_length(batch["text"])
        columns = [
            batch["doc_id"],
            n_bytes,
            totals,
            totals > max_tokens,
            prefix_lengths,
        ]
        return [*columns, as_lists(counts, bounds)] if keep_prefixes else columns

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_in_budget long"
    if keep_prefixes:
        schema += ", prefix_tokens array<int>"
    return map_batches(
        docs.select(doc_id(), sanitize_text()), count_batch_tokens, schema
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the first `n_chars` code points of a text."""
    return coalesce(get(prefix_tokens, least(n_chars, size(prefix_tokens)) - 1), lit(0))


def truncate(text: Column, prefix_tokens: Column, max_tokens: Column) -> Column:
    """Return the longest prefix of `text` that encodes to at most `max_tokens` tokens."""
    valid_lengths = transform(
        prefix_tokens, lambda count, i: when(count <= max_tokens, i + 1)
    )
    return left(text, coalesce(array_max(valid_lengths), lit(0)))


class PrefixCounter:
    """Counts tokens per prefix using a serialised SentencePiece model.

    Lookup tables are built lazily, once per Python worker.
    """

    def __init__(self, model: bytes):
        self._model = model

    def prefix_counts(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token counts after each code point, and each text's offsets."""
        texts = texts.cast(pa.string())
        # The model prepends a space to every non-empty text.
        padded = pc.binary_join_element_wise("", texts, " ")
        deltas, bounds = self._rises_of_texts(padded)
        totals = counts_to_bounds(deltas)
        counts = totals[1:] - np.repeat(totals[bounds[:-1]], np.diff(bounds))
        return np.delete(counts.astype(np.int32), bounds[:-1]), bounds - np.arange(
            len(bounds)
        )

    def require_supported(self) -> None:
        expected = [
            len(self._encoder.encode(_PROBE_TEXT[: i + 1]))
            for i in range(len(_PROBE_TEXT))
        ]
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._pieces.keys()
        )
        if (
            spans_words
            or self.prefix_counts(pa.array([_PROBE_TEXT]))[0].tolist() != expected
        ):
            raise ValueError(
                "needs a BPE model with byte fallback that leaves its input unchanged"
            )

    @cached_property
    def _encoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        encoder = self._encoder
        automaton = ahocorasick.Automaton()
        reserved_checks = (
            encoder.is_control,
            encoder.is_unknown,
            encoder.is_byte,
            encoder.is_unused,
        )
        for token_id in range(len(encoder)):
            if not any(check(token_id) for check in reserved_checks):
                piece = encoder.id_to_piece(token_id)
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_follow(self):
        @lru_cache(maxsize=1 << 18)
        def is_valid_pair(previous: str, piece: str) -> bool:
            # No piece contains NUL, so it separates the pair from the space the model prepends.
            pieces = self._encoder.encode(f"\0{previous}{piece}", out_type=str)[2:]
            return pieces == ([previous, piece] if previous else [piece])

        return is_valid_pair

    @cached_property
    def _rises_of_texts(self) -> ChunkCache:
        return ChunkCache(lambda chunks: [self._rises(chunk) for chunk in chunks], "h")

    def _rises(self, chunk: str) -> bytes:
        """Return the token count delta for each code point in `chunk`, packed as int16."""
        counts = [0]
        last_pieces = [""]
        is_valid_pair = self._may_follow

        def apply_byte_fallback(end: int) -> None:
            for character in chunk[len(counts) - 1 : end]:
                counts.append(counts[-1] + len(character.encode()))
                last_pieces.append("")

        n_processed = 0
        for position, piece in self._pieces.iter(chunk.replace(" ", SPACE_MARKER)):
            if position < n_processed:
                continue
            if position > n_processed:
                apply_byte_fallback(position)
                n_processed = position
            start = position + 1 - len(piece)
            if is_valid_pair(last_pieces[start], piece):
                counts.append(counts[start] + 1)
                last_pieces.append(piece)
                n_processed += 1
        if n_processed < len(chunk):
            apply_byte_fallback(len(chunk))
        return array("h", map(sub, counts[1:], counts)).tobytes()
