import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    detect_contamination,
    smith_waterman,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.shop import collect_row_counts, create_df

BENCHMARK_ITEM = generate_text(100, 40)


def create_benchmark_df(spark, *rows):
    return create_df(spark, "item_id long, text string", rows)


def collect_contaminated_docs(spark, rows, items, **config_kwargs) -> dict:
    result_df = detect_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, *items),
        DecontaminationConfig(**config_kwargs),
    )
    results = result_df.collect()
    assert len(results) == len(rows)
    return {row.doc_id: row for row in results if row.contaminated}


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 5), max_size=15), st.lists(st.integers(0, 5), max_size=25)
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_sample_contamination_matches_ngram_overlap(spark, sample_dir, sample_rows):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.lower())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in sample_rows
    }
    result_df = queries.query_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_flags_edited_copies_but_not_hard_negatives(spark, filter_words):
    tokens = BENCHMARK_ITEM.split()
    copies = [
        tokens,
        [f"“{word.upper()}”," for word in tokens],
        ["other" if i % 4 == 3 else word for i, word in enumerate(tokens)],
        [f"{word} indeed" if i % 3 == 2 else word for i, word in enumerate(tokens)],
        [word for i, word in enumerate(tokens) if i % 5],
        tokens[20:] + tokens[:20],
    ]
    hard_negatives = [tokens[5:12], sorted(tokens), tokens[::-1]]
    texts = [
        f"{generate_text(1, 300)} {' '.join(variant)} {generate_text(2, 300)}"
        for variant in copies + hard_negatives
    ]
    contaminated = collect_contaminated_docs(
        spark, list(enumerate(texts)), [(7, BENCHMARK_ITEM)], filter_words=filter_words
    )
    assert sorted(contaminated) == list(range(len(copies)))
    assert contaminated[0][2:] == contaminated[1][2:] == (1, 7, 80, 1.0, 300, 340)


def test_many_copies_do_not_mark_item_seeds_as_common(spark):
    first_half = " ".join(BENCHMARK_ITEM.split()[:20])
    rows = [
        (n, f"{generate_text(n, 5)} {first_half} {generate_text(n + 500, 5)}")
        for n in range(200, 400)
    ]
    assert (
        len(
            collect_contaminated_docs(
                spark, rows, [(1, BENCHMARK_ITEM)], rare_contexts=2
            )
        )
        == 200
    )


@pytest.mark.parametrize("rest_is_quoted", [False, True])
def test_detects_partial_quote_across_many_near_duplicates(spark, rest_is_quoted):
    # Synthetic near-duplicates of one page, each with two words replaced.
    page = f"{generate_text(1, 20)} {' '.join(BENCHMARK_ITEM.split()[:26])} {generate_text(2, 20)}"
    rows = [(n, replace_random_words(page, 2, n)) for n in range(3000)]
    rows += [(-1, " ".join(BENCHMARK_ITEM.split()[24:]))] * rest_is_quoted
    assert len(collect_contaminated_docs(spark, rows, [(1, BENCHMARK_ITEM)])) == len(
        rows
    )


@pytest.mark.parametrize("item_words, quoted", [(40, 13), (16, 8)])
def test_detects_minimum_length_overlap_of_common_ngrams(spark, item_words, quoted):
    tokens = BENCHMARK_ITEM.split()[:item_words]
    trigrams = [" ".join(tokens[i : i + 3]) for i in range(quoted - 2)] * 40
    rows = [
        (n, f"{generate_text(n, 2)} {trigram}")
        for n, trigram in enumerate(trigrams, 200)
    ]
    quote = f"{generate_text(1, 100)} {' '.join(tokens[:quoted])}"
    rows += [(1, " ".join(tokens)), (2, quote), (3, f"{generate_text(2, 50)} {quote}")]
    contaminated = collect_contaminated_docs(spark, rows, [(1, " ".join(tokens))])
    assert {doc_id: row.start_word for doc_id, row in contaminated.items()} == {
        1: 0,
        2: 100,
        3: 150,
    }


def test_handles_edge_case_rows_and_items(spark):
    last_words = " ".join(generate_text(5, 120_000).split()[-30:])
    too_short_items = [(1, None), (2, ""), (3, "one")]
    items = [
        *too_short_items,
        (5, generate_text(1, 20)),
        (4, generate_text(1, 20)),
        (None, last_words),
    ]
    contaminated = collect_contaminated_docs(
        spark, EDGE_CASE_ROWS, [*items, (6, generate_text(4, 30))]
    )
    assert {
        doc_id: (row.item_id, row.end_word) for doc_id, row in contaminated.items()
    } == {
        6: (4, 20),
        9: (None, 120_000),
        None: (6, 30),
    }


def test_drop_contaminated_distinguishes_texts_with_same_id(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, (1, generate_text(2, 30)))
    )
    assert collect_row_counts(clean_df) == collect_row_counts(
        docs_df.filter(~docs_df.text.eqNullSafe(generate_text(2, 70)))
    )


def test_handles_empty_inputs(spark):
    assert not collect_contaminated_docs(spark, [], [(1, BENCHMARK_ITEM)])
    assert not collect_contaminated_docs(spark, [(1, BENCHMARK_ITEM)], [])
