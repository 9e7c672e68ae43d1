import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.language_model import (
    END_TOKEN,
    ClassModelConfig,
    score_documents,
    train_class_model,
)
from starloom.llm.word_blocks import split_large_counts, sum_counts_by_code
from starloom.llm.word_classes import (
    count_class_bigrams,
    exchange_clustering,
    gain_bounds,
    log_likelihood,
    move_gains,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower,
    generate_text,
    words,
)

SMALL_MODEL_SETTINGS = ClassModelConfig(
    classes=6, word_units=20, ending_units=8, head_words=200
)


def tokenize(text):
    return [*words(lower(text)), END_TOKEN]


def expected_base_metrics(counts: Counter, text) -> tuple:
    total = counts.total()
    score = sum(
        math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokenize(text)
    )
    return (
        len(tokenize(text)),
        sum(t in counts for t in tokenize(text)),
        total,
        pytest.approx(score),
    )


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir, sample_rows
):
    held_out_ids = {
        doc_id for doc_id, _ in sample_rows if crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        t
        for doc_id, text in sample_rows
        if doc_id not in held_out_ids
        for t in tokenize(text)
    )
    actual = sorted(queries.query_language_scores(spark, sample_dir).collect())
    expected = [
        (doc_id, doc_id in held_out_ids, *expected_base_metrics(counts, text))
        for doc_id, text in sorted(sample_rows)
    ]
    assert [row[:6] for row in actual] == expected
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.95 * len(
        held_out_rows
    )


def test_scores_match_reference_on_edge_case_rows(spark):
    training_rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 80, vocabulary=60)) for n in range(20, 80)),
    ]
    model = train_class_model(
        create_documents_df(spark, training_rows), SMALL_MODEL_SETTINGS
    )
    assert (
        1
        < len(model.lexicon.words)
        <= 1 + SMALL_MODEL_SETTINGS.head_words
        < model.counts.count()
    )

    class_by_word = dict(model.counts.select("word", "class").collect())

    def get_classes(tokens):
        fallback_classes = model.unit_classes[
            model.lexicon.look_up(pa.array(tokens))[0]
        ].tolist()
        return list(map(class_by_word.get, tokens, fallback_classes))

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    class_bigrams = Counter(
        bigram
        for _, text in training_rows
        for bigram in pairwise([0, *get_classes(tokenize(text))])
    )
    class_totals = Counter(get_classes(list(counts.elements())))
    class_vocab_sizes = Counter(get_classes(list(counts)))

    def reference_score(text) -> float:
        log_prob = 0
        for token, (prev_class, token_class) in zip(
            tokenize(text), pairwise([0, *get_classes(tokenize(text))])
        ):
            prior = (class_totals[token_class] + 1) / (
                class_totals.total() + SMALL_MODEL_SETTINGS.classes
            )
            transition_prob = (
                class_bigrams[prev_class, token_class]
                + SMALL_MODEL_SETTINGS.classes * prior
            ) / (class_totals[prev_class] + SMALL_MODEL_SETTINGS.classes)
            smoothed_count = (
                counts[token] - 0.75
                if token in counts
                else 0.75 * class_vocab_sizes[token_class] + 1
            )
            log_prob += math.log10(
                transition_prob * smoothed_count / (class_totals[token_class] + 1)
            )
        return log_prob

    rows = [*EDGE_CASE_ROWS, (99, "never seen before")]
    actual = (
        score_documents(create_documents_df(spark, rows), model)
        .orderBy("doc_id", "n_tokens")
        .collect()
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], len(words(row[1]))))
    expected = [
        (
            doc_id,
            *expected_base_metrics(counts, text),
            pytest.approx(reference_score(text)),
        )
        for doc_id, text in rows
    ]
    assert [row[:6] for row in actual] == expected


def test_reordering_words_increases_perplexity(spark):
    rng = random.Random(0)
    word_groups = [
        ["the", "a"],
        ["cat", "dog", "hen"],
        ["sees", "bites"],
        ["mice", "corn", "us"],
    ]
    texts = [
        " ".join(rng.choice(group) for group in word_groups * 5) for _ in range(40)
    ]
    model = train_class_model(
        create_documents_df(spark, list(enumerate(texts))), SMALL_MODEL_SETTINGS
    )
    eval_df = create_documents_df(
        spark, [(1, "a hen bites corn"), (2, "corn bites hen a")]
    )
    fluent, reordered = sorted(score_documents(eval_df, model).collect())
    assert fluent.base_score == pytest.approx(reordered.base_score)
    assert reordered.perplexity > 10 * fluent.perplexity


def test_tail_words_are_clustered_by_their_own_contexts(spark):
    rng = random.Random(0)
    nouns, verbs = ([f"{stem}{n}ing" for n in range(150)] for stem in ("noun", "verb"))
    phrases = [
        *(f"the {noun} is" for noun in nouns),
        *(f"we {verb} it" for verb in verbs),
    ]
    docs_df = create_documents_df(
        spark, [(n, " ".join(rng.choices(phrases, k=50))) for n in range(150)]
    )
    config = replace(
        SMALL_MODEL_SETTINGS, classes=8, word_units=4, head_words=100, shard_tokens=5000
    )
    model = train_class_model(docs_df, config)
    swapped = [
        *(f"we {noun} it" for noun in nouns),
        *(f"the {verb} is" for verb in verbs),
    ]
    eval_df = create_documents_df(spark, list(enumerate(phrases + swapped)))
    scored_rows = sorted(score_documents(eval_df, model).collect())
    assert all(
        original_row.score > swapped_row.score + 2
        for original_row, swapped_row in zip(scored_rows, scored_rows[len(phrases) :])
    )


def test_move_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    word_ids = rng.zipf(1.5, 2000) % 25
    assignments = rng.integers(5, size=25)
    bigrams = np.zeros((25, 25), int)
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(5, dtype=int)[assignments]
    counts = np.column_stack(
        [off_diagonal @ membership, off_diagonal.T @ membership, bigrams.diagonal()]
    )
    class_bigrams = count_class_bigrams(bigrams, assignments, 5)
    gains = move_gains(
        class_bigrams, assignments, *counts.nonzero(), counts[counts > 0]
    )
    for word_id, target_class in np.ndindex(25, 5):
        updated_class_bigrams = count_class_bigrams(
            bigrams, np.where(np.arange(25) == word_id, target_class, assignments), 5
        )
        assert gains[word_id, target_class] == pytest.approx(
            log_likelihood(updated_class_bigrams) - log_likelihood(class_bigrams)
        )


@pytest.mark.parametrize("length", [5, 60, 2000, 50_000])
def test_move_gains_do_not_exceed_bounds(length):
    rng = np.random.default_rng(length)
    vocab, word_ids = np.unique(rng.zipf(1.7, length) % 900, return_inverse=True)
    assignments = rng.integers(4, size=len(vocab))
    bigrams = np.zeros((len(vocab), len(vocab)), int)
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(5, dtype=int)[assignments]
    counts = np.column_stack(
        [off_diagonal @ membership, off_diagonal.T @ membership, bigrams.diagonal()]
    )
    gain_args = (
        count_class_bigrams(bigrams, assignments, 5),
        assignments,
        *counts.nonzero(),
        counts[counts > 0],
    )
    bounds = gain_bounds(*gain_args)
    assert np.isfinite(bounds).any() and (move_gains(*gain_args) <= bounds).all()


@pytest.mark.parametrize("first", [0, 2**60])
def test_split_counts_sum_to_original_totals(first):
    totals = [1, 65_535, 65_536, 131_070, 5_000_000_000]
    codes, actual_totals = sum_counts_by_code(
        *split_large_counts(first + np.arange(5), np.array(totals))
    )
    assert (codes.tolist(), actual_totals.tolist()) == (
        list(range(first, first + 5)),
        totals,
    )


def test_exchange_clustering_reaches_local_optimum():
    word_ids = np.random.default_rng(0).zipf(1.5, 2000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(word_ids, 1), word_ids), 1)

    def reference_log_likelihood(assignments):
        class_bigrams = count_class_bigrams(bigrams, assignments, 5)
        nonzero_counts = class_bigrams[class_bigrams > 0]
        class_totals = class_bigrams.sum(axis=0)[class_bigrams.sum(axis=0) > 0]
        return nonzero_counts @ np.log(nonzero_counts) - 2 * class_totals @ np.log(
            class_totals
        )

    fitted_assignments = exchange_clustering(bigrams, classes=5, passes=100)
    candidates = (
        np.where(np.arange(25) == word_id, target_class, fitted_assignments)
        for word_id in range(1, 25)
        for target_class in range(1, 5)
    )
    assert max(map(reference_log_likelihood, candidates)) == pytest.approx(
        reference_log_likelihood(fitted_assignments), abs=1e-6
    )


def test_handles_empty_inputs(spark):
    model = train_class_model(create_documents_df(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(create_documents_df(spark, []), model).isEmpty()
    [row] = score_documents(
        create_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert row[:6] == (1, 3, 0, 0, 0.0, pytest.approx(3 * math.log10(1 / 6)))
