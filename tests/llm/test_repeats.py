from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.fm_index import SEPARATOR, FMIndex
from starloom.llm.repeats import RepeatSearchConfig, remove_repeats
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    expected_repeat_removal,
)
from tests.shop import collect_row_counts


def collect_deduplicated_docs(spark, rows, **config_kwargs) -> Counter:
    return collect_row_counts(
        remove_repeats(
            create_documents_df(spark, rows), RepeatSearchConfig(**config_kwargs)
        ).drop("removed")
    )


@settings(max_examples=300)
@given(
    text=st.lists(st.integers(0, 3), max_size=150),
    query=st.lists(st.integers(0, 4), min_size=1, max_size=30),
    limit=st.integers(0, 150),
    min_length=st.integers(1, 4),
)
def test_matching_statistics_agree_with_brute_force(text, query, limit, min_length):
    def longest_match_length(end: int) -> int:
        substrings = (bytes(query[start:end]) for start in range(end - min_length + 1))
        match_lengths = (
            len(s)
            for s in substrings
            if SEPARATOR not in s and s in bytes(text[:limit])
        )
        return max(match_lengths, default=0)

    ends = np.arange(1, len(query) + 1)
    index = FMIndex(np.array([*text, SEPARATOR]))
    actual = index.matching_statistics(
        np.array(query), ends, np.full_like(ends, limit), min_length
    )
    assert actual.tolist() == [longest_match_length(end) for end in ends]


def test_sample_matches_sliding_window_reference(spark, sample_dir, sample_rows):
    reference_rows = expected_repeat_removal(sample_rows)
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in reference_rows
    ]
    result_df = queries.query_repeated_passages(spark, sample_dir)
    assert collect_row_counts(result_df) == Counter(expected)
    sql = (queries.SQL_FOLDER / "repeated_passages.sql").read_text()
    assert_matches_sql(result_df, sql, sample_dir)


def test_frequent_passage_removal_is_exact_across_partitions_and_shards(spark):
    passage = generate_text(0, 45)
    texts = [
        f"{generate_text(n, n % 30)} {replace_random_words(passage, n % 3, n)} {generate_text(-n, 9)}"
        for n in range(200)
    ]
    rows = list(enumerate([*texts, *[generate_text(7, 90)] * 60, "a b c " * 400]))[::-1]
    actual = collect_deduplicated_docs(
        spark, rows, passages_per_lane=6, bytes_per_shard=4000
    )
    assert actual == Counter(expected_repeat_removal(rows))


@pytest.mark.parametrize(("window", "anchor_words"), [(1, 1), (7, 3)])
def test_removes_repeats_from_small_vocabulary_text(spark, window, anchor_words):
    rows = [(n, generate_text(n, 4 * n, vocabulary=3)) for n in range(30)]
    actual = collect_deduplicated_docs(
        spark, rows, window=window, anchor_words=anchor_words
    )
    assert actual == Counter(expected_repeat_removal(rows, window))


def test_merges_adjacent_spans_and_ignores_repeats_shorter_than_window(spark):
    long_passage = generate_text(1, 30)
    min_length_passage = generate_text(2, 20)
    short_passage = generate_text(3, 19)
    rows = [
        (1, f"{long_passage} a {min_length_passage} b {short_passage}"),
        (
            2,
            f"c {long_passage} {min_length_passage} d {short_passage} e {min_length_passage}",
        ),
    ]
    spans = dict(
        remove_repeats(create_documents_df(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    assert spans == {1: [], 2: [(1, 51), (72, 92)]}


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (0, generate_text(4, 90))]
    assert collect_deduplicated_docs(spark, rows) == Counter(
        expected_repeat_removal(rows)
    )


def test_handles_empty_input(spark):
    assert not collect_deduplicated_docs(spark, [])
