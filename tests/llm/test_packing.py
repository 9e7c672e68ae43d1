from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.chunks import ChunkCache
from starloom.llm.packing import (
    TOKEN_ID_DTYPE,
    OpenBins,
    _LazyTokenizer,
    assemble_sequences,
    pack_pieces,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.shop import collect_row_counts

FRAGMENTS = [*" \n\u00a0\u3000\x85é1!", "  ", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=15).map(
    "".join
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return _LazyTokenizer(queries.get_tokenizer_path("byte_bpe_50k.json"))


def as_bytes(ids) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def expected_pieces(rows, encode):
    for doc_id, text in rows:
        ids = [*encode(text), 2]
        for piece_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            yield doc_id, piece_index, start, end - start, as_bytes(ids[start:end])


def sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    pieces_by_sequence = defaultdict(list)
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        pieces_by_sequence[sequence_id].append((offset, length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*pieces)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(pieces[-1]) for pieces in pieces_by_sequence.values()]


@settings(max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encode, encoder, texts):
    cache = ChunkCache(
        lambda chunks: [as_bytes(encode(c)) for c in chunks], TOKEN_ID_DTYPE, memory=500
    )
    for encode_chunked in (cache, cache, encoder.encode):
        ids, offsets = encode_chunked(pa.array(["sliced off", *texts])[1:])
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(encode, texts)
        )


@settings(max_examples=500)
@given(text=st.text("aZst'.,|_$1 \n\r\té×яΩ中\u0301", max_size=25))
def test_punctuation_and_line_breaks_match_full_text_encoding(encode, encoder, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_encoder_batches_words(encode, monkeypatch):
    text = " ".join(
        f"word{a}{b}{punctuation}"
        for a in "abcdefgh"
        for b in "ijklmnop"
        for punctuation in ".,!"
    )
    inputs = []
    encode_batch = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer, texts, **kwargs):
        inputs.extend(texts)
        return encode_batch(tokenizer, texts, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    ids, _ = _LazyTokenizer(queries.get_tokenizer_path("byte_bpe_50k.json")).encode(
        pa.array([text])
    )
    assert ids.tolist() == encode(text) and len(inputs) == 4


@settings(max_examples=200)
@given(lengths=st.lists(st.integers(1, 12), max_size=60), limit=st.integers(1, 4))
def test_open_bins_uses_best_fit_and_closes_fullest_bin(lengths, limit):
    bins, free_spaces = OpenBins(12, limit), []
    for piece_index, length in enumerate(lengths):
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=12
        )
        assert bins.place(length, piece_index)[1] == 12 - best_fit_space
        if best_fit_space < 12:
            free_spaces.remove(best_fit_space)
        free_spaces = sorted(filter(None, [*free_spaces, best_fit_space - length]))[
            -limit:
        ]


def test_sample_packing_is_lossless_and_dense(spark, sample_dir, sample_rows, encode):
    packed_df = queries.query_packed_pieces(spark, sample_dir)
    expected = [
        (*piece[:4], crc32(piece[4])) for piece in expected_pieces(sample_rows, encode)
    ]
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == Counter(
        expected
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 1024 and sum(lengths) > 0.97 * 1024 * len(lengths)


def test_edge_case_rows_round_trip_through_sequences(spark, encode):
    packed_df = pack_pieces(
        queries.build_training_pieces(create_documents_df(spark, EDGE_CASE_ROWS)), 1024
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
        if row.offset in sequences[row.sequence_id].offsets
    ]
    assert Counter(actual) == Counter(expected_pieces(EDGE_CASE_ROWS, encode))


def test_partitioned_packing_is_deterministic_with_skewed_lengths(spark):
    length_expr = "if(id % 3 = 0, 40, 1 + pmod(hash(id), 100)) AS length"
    pieces_df = spark.range(9000).selectExpr(
        length_expr, "id AS number", "'old' AS offset", "1 AS lane"
    )
    packed_df = pack_pieces(pieces_df, 100, open_bins=256, pieces_per_lane=2000)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 100 and sum(lengths) > 0.9 * 100 * len(lengths)
    assert packed_df.select("number").distinct().count() == 9000
    assert collect_row_counts(packed_df.filter("number >= 0")) == collect_row_counts(
        packed_df
    )


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(1, 12).toDF("length"), 10)


def test_handles_empty_input(spark):
    assert pack_pieces(
        queries.build_training_pieces(create_documents_df(spark, [])), 1024
    ).isEmpty()
