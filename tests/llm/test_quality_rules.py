import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, when

from starloom.llm import queries
from starloom.llm.quality_rules import (
    LEVELS,
    QualityPolicy,
    binomial_p_value,
    calibrate_levels,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text, words
from tests.shop import collect_row_counts, create_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_COLUMNS = ("doc_id", *COUNT_COLUMNS, "base_failed")


def expected_base_metrics(doc_id, text) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def create_labels_df(spark, *rows):
    return create_df(spark, "doc_id long, quality int", rows)


def collect_certified_levels(spark, rows, **policy_kwargs) -> dict:
    holdout_df = create_df(spark, "stratum string, good boolean, passes_from int", rows)
    return dict(calibrate_levels(holdout_df, QualityPolicy(**policy_kwargs)).collect())


def test_sample_counts_are_exact_without_python_udfs(
    spark, sample_dir, sample_rows, written_plans
):
    result_df = queries.query_quality_verdicts(spark, sample_dir)
    assert collect_row_counts(result_df.select(*BASE_COLUMNS)) == Counter(
        expected_base_metrics(*row) for row in sample_rows
    )
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert written_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in written_plans
    )


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    docs_df, labels_df = (
        queries.read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = evaluate_quality(docs_df, labels_df.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    held_out_groups = verdicts_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality", "stratum")
    for quality, _, keep_rate in held_out_groups.agg(
        avg(col("kept").cast("int"))
    ).collect():
        assert keep_rate > 0.98 if quality else keep_rate < 0.2


def test_p_values_match_binomial_cdf(spark):
    def binomial_cdf(failures, n):
        def log_pmf(k):
            log_coefficient = (
                math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            )
            return log_coefficient + k * math.log(0.05) + (n - k) * math.log(0.95)

        return sum(math.exp(log_pmf(k)) for k in range(failures + 1))

    cases = [(0, 1), (0, 59), (1, 21), (20, 500), (21, 500), (49_500, 10**6)]
    cases_df = create_df(spark, "k long, n long", [*cases, (0, 0), (5, 100)])
    actual = [
        row[0]
        for row in cases_df.select(
            binomial_p_value(cases_df.k, cases_df.n, 0.05)
        ).collect()
    ]
    assert actual == pytest.approx(
        [*(binomial_cdf(*case) for case in cases), 1, 1], rel=1e-7
    )


def test_more_strata_require_more_labels_and_small_strata_are_pooled(spark):
    def make_passing_rows(stratum, count):
        return [(stratum, True, LEVELS[0])] * count

    assert collect_certified_levels(
        spark, make_passing_rows("a", 60), fewest_labels=50
    ) == {"a": 0}
    two_strata_rows = make_passing_rows("a", 60) + make_passing_rows("b", 72)
    assert collect_certified_levels(spark, two_strata_rows, fewest_labels=50) == {
        "a": None,
        "b": 0,
    }
    assert collect_certified_levels(
        spark, two_strata_rows + make_passing_rows(None, 1), fewest_labels=100
    ) == {None: 0}


def test_false_rejection_bound_holds_when_stricter_levels_have_lower_error(spark):
    rng = random.Random(0)
    rows = []
    for stratum in map(str, range(40)):
        rows += [(stratum, True, math.ceil(rng.expovariate(0.5))) for _ in range(400)]
        rows += [(stratum, False, rng.randint(1, 12)) for _ in range(2000)]
    false_rejection_rates = [
        math.exp(-0.5 * level)
        for level in collect_certified_levels(spark, rows).values()
    ]
    assert 0.01 < max(false_rejection_rates) <= 0.05


@pytest.mark.parametrize("english, french", [(100, 0), (200, 0), (200, 5)])
def test_evaluates_unlabelled_languages_across_label_counts(spark, english, french):
    good_rows = [
        (n, generate_text(n, 60), "en" if n < english else "fr")
        for n in range(english + french)
    ]
    # Synthetic low-quality text with a high symbol ratio.
    noisy_text = generate_text(1000, 60).replace(" ", " #$")
    unlabelled_rows = [
        (-1, noisy_text, None),
        (-2, noisy_text, "de"),
        (-3, generate_text(1001, 60), None),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string, lang string", good_rows + unlabelled_rows
    )
    result_df = evaluate_quality(
        docs_df, create_labels_df(spark, *((row[0], 1) for row in good_rows))
    )
    assert {row.doc_id for row in result_df.collect() if not row.kept} == {-1, -2}


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (11, f"a | b\n\n \n \na | b\r\na | b\n{generate_text(9, 44)}"),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "lang", when(col("doc_id") > 6, "en")
    )
    labels_df = create_labels_df(spark, (6, 1), (6, 0), (7, None), (None, 1), (404, 1))
    result_df = evaluate_quality(docs_df, labels_df)
    assert collect_row_counts(result_df.select(*BASE_COLUMNS)) == Counter(
        expected_base_metrics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed OR limit_scale IS NOT NULL").isEmpty()
    assert collect_row_counts(
        drop_low_quality(docs_df, labels_df)
    ) == collect_row_counts(docs_df.filter("nvl(doc_id, 6) IN (6, 7, 9, 11)"))


def test_handles_empty_inputs(spark):
    assert evaluate_quality(
        create_documents_df(spark, []), create_labels_df(spark)
    ).isEmpty()
