from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from starloom.llm import queries
from starloom.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    tokens_in_prefix,
    truncate,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.shop import collect_row_counts

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\0",
    "the",
    "ing",
    "é",
    "中",
    "--",
    "12",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=15).map(
    "".join
)


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counter(model_path):
    return PrefixCounter(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def encoded_length(model_path):
    encoder = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(encoder.encode(text or ""))


@settings(max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_sentencepiece(counter, encoded_length, texts):
    counts, offsets = counter.prefix_counts(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = [encoded_length(text[: i + 1]) for i in range(len(text))]
        assert counts[start:end].tolist() == expected


def test_totals_match_reference_on_sample_and_edge_case_rows(
    spark, sample_dir, sample_rows, model_path, encoded_length
):
    edge_case_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS), model_path, 4096
    )
    result_df = (
        queries.query_token_counts(spark, sample_dir)
        .union(edge_case_df)
        .drop("chars_in_budget")
    )
    expected_lengths = [
        (doc_id, len((text or "").encode()), encoded_length(text))
        for doc_id, text in sample_rows + EDGE_CASE_ROWS
    ]
    assert collect_row_counts(result_df) == Counter(
        (*row, row[2] > 4096) for row in expected_lengths
    )


@pytest.mark.parametrize("budget", [0, 2, 3, 50])
def test_stored_prefix_counts_support_truncation_and_lookup(
    spark, model_path, encoded_length, budget
):
    docs_df = create_documents_df(
        spark, [(1, "the international \U0001fae8 understanding"), (2, "")]
    )
    counts_df = count_tokens(docs_df, model_path, budget, keep_prefixes=True)
    result_df = counts_df.join(docs_df.select("doc_id", "text"), "doc_id").select(
        "text",
        "chars_in_budget",
        truncate(col("text"), col("prefix_tokens"), lit(budget)),
        tokens_in_prefix(col("prefix_tokens"), lit(budget + 12)),
    )
    for text, chars_in_budget, truncated_text, token_count in result_df.collect():
        expected_chars = max(
            n for n in range(len(text) + 1) if encoded_length(text[:n]) <= budget
        )
        assert (chars_in_budget, truncated_text) == (
            expected_chars,
            text[:expected_chars],
        )
        assert token_count == encoded_length(text[: budget + 12])


def test_handles_empty_input(spark, model_path):
    assert count_tokens(create_documents_df(spark, []), model_path, 10).isEmpty()
