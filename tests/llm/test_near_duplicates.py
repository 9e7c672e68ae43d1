from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import near_duplicates, queries
from starloom.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    expected_duplicate_groups,
    generate_text,
)
from tests.shop import collect_row_counts


def collect_duplicate_groups(spark, rows, **config_kwargs) -> Counter:
    return collect_row_counts(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), MinHashConfig(**config_kwargs)
        ).drop("kept")
    )


def test_sample_matches_all_pairs_reference(spark, sample_dir, sample_rows):
    expected = [
        (*row, row[0] == row[2]) for row in expected_duplicate_groups(sample_rows)
    ]
    result_df = queries.query_near_duplicates(spark, sample_dir)
    assert collect_row_counts(result_df) == Counter(expected)
    assert_matches_sql(
        result_df, (queries.SQL_FOLDER / "near_duplicates.sql").read_text(), sample_dir
    )


@pytest.mark.parametrize("most_tiles", [2, 10**6], ids=["split", "whole"])
def test_large_cluster_near_threshold_is_exact_with_small_tiles(spark, most_tiles):
    original = generate_text(1, 150)
    texts = [
        replace_random_words(original, 1 + n % 6, n, vocabulary=4) for n in range(240)
    ]
    chain = [generate_text(2, 150)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], 3, step))
    rows = list(enumerate(texts + chain))
    assert collect_duplicate_groups(
        spark, rows, block_texts=16, most_tiles=most_tiles
    ) == Counter(expected_duplicate_groups(rows))


def test_similarity_threshold_is_inclusive(spark):
    tokens = generate_text(1, 404, vocabulary=10**9).split()
    other_tokens = generate_text(2, 404, vocabulary=10**9).split()
    texts = [tokens, tokens[:304], other_tokens, other_tokens[:303]]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    assert sorted(collect_duplicate_groups(spark, rows)) == [
        (0, 400, 0),
        (1, 300, 0),
        (2, 400, 2),
        (3, 299, 3),
    ]


def test_similar_clusters_and_templated_texts_stay_within_tile_limit(
    spark, monkeypatch
):
    original_merge = near_duplicates._merge_fringe
    tile_counts = []

    def merge_spy(members_df, *args):
        tile_counts_df = members_df.selectExpr(
            "fringe_blocks * (fringe_blocks + core_blocks)"
        )
        tile_counts.extend(row[0] for row in tile_counts_df.collect())
        return original_merge(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_merge_fringe", merge_spy)
    templated_texts = [
        f"{generate_text(0, 160)} {generate_text(n, 40, 10**9)}" for n in range(10, 310)
    ]
    clustered_texts = [
        f"{generate_text(1, 160)} {generate_text(2 + n % 2, 39)} {n}"
        for n in range(600)
    ]
    actual = collect_duplicate_groups(
        spark, list(enumerate(templated_texts + clustered_texts)), block_texts=16
    )
    assert sorted(actual) == [(n, 196, min(n, 300 + n % 2)) for n in range(900)]
    assert max(tile_counts, default=0) <= MinHashConfig().most_tiles


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(1, 60)),
        (11, replace_random_words(generate_text(5, 120_000), 100, 1)),
    ]
    result_df = find_near_duplicate_groups(create_documents_df(spark, rows))
    assert collect_row_counts(result_df.drop("kept")) == Counter(
        expected_duplicate_groups(rows)
    )
    assert collect_row_counts(result_df.filter("NOT kept").select("doc_id")) == Counter(
        [(5,), (None,), (11,)]
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_row_counts(drop_near_duplicates(docs_df)) == collect_row_counts(
        docs_df.filter("NOT doc_id <=> 5").distinct()
    )


def test_handles_empty_input(spark):
    assert not collect_duplicate_groups(spark, [])


@pytest.mark.parametrize("size", [140, 7000])
def test_minhash_collisions_follow_binomial_distribution(size):
    minhash, collisions = MinHashConfig(), []
    for seed in range(150):
        tokens = generate_text(seed, size + size // 7 + 4, vocabulary=10**6).split()
        texts = pa.array([" ".join(tokens[: size + 4]), " ".join(tokens[size // 7 :])])
        left_signature, right_signature = minhash.signatures(
            minhash.shingle_sets(texts)
        ).to_pylist()
        collisions.append(np.equal(left_signature, right_signature).sum())
    assert np.mean(collisions) == pytest.approx(96, abs=1.5)
    assert np.std(collisions) == pytest.approx(4.9, abs=1)
    assert min(collisions) >= minhash.least_collisions == 71
