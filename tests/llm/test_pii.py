"""All personal data and credentials in these tests are synthetic."""

import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.boosting import BoostedTrees, fit_isotonic_calibration
from starloom.llm.pii import (
    detect_pii,
    redact_pii,
    surrogate_model,
    train_span_model,
)
from starloom.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
)
from starloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.shop import collect_row_counts, create_df

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- (é0٣",
    "b@c.d",
    "1.2",
    ".255",
    ".256",
    "4111111111111111",
    "+1 555",
    "0100",
]


def expected_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value[::-1] if char.isdigit()]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
            "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind in PII_PATTERNS
        for match in re.finditer(PII_PATTERNS[kind], text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def compute_precision_recall(model, examples) -> tuple[float, float]:
    """Return example-level precision and recall for detecting at least one labelled span."""
    predictions = [
        {span for span, _ in detections}
        for detections in model.find([text for text, _ in examples])
    ]
    true_positives = sum(
        bool(spans & set(true_spans))
        for spans, (_, true_spans) in zip(predictions, examples)
    )
    return true_positives / sum(map(bool, predictions)), true_positives / sum(
        bool(true_spans) for _, true_spans in examples
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == expected_spans(text)


def test_prefilter_matches_every_text_with_candidate_spans(spark):
    rng = random.Random(0)
    fragments = [
        *FRAGMENTS,
        *" at , AT ,[at],(dot), dot ,jo,zoé,.org,:,::,F,\n".split(","),
    ]
    texts = ["jane at example.com", "zoé AT société.рф", "::a"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(20_000)
    ]
    rows = [
        (text,)
        for text in texts
        if find_candidate_spans(text) or find_strict_spans(text)
    ]
    candidates_df = create_df(spark, "text string", rows)
    assert [row[0] for row in rows[:3]] == texts[:3]
    assert (
        candidates_df.filter(~candidates_df.text.rlike(PREFILTER_PATTERN)).collect()
        == []
    )


def test_sample_keeps_strict_spans_and_adds_no_false_positives(
    spark, sample_dir, sample_rows
):
    results_by_id = {
        row.doc_id: row for row in queries.query_pii(spark, sample_dir).collect()
    }
    extra_span_count = 0
    for doc_id, text in sample_rows:
        spans = sorted(expected_spans(text), key=lambda span: span[1])
        strict_labels, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        digest = sha256(",".join(strict_labels).encode()).hexdigest()
        assert results_by_id[doc_id][1:6] == (
            *(kind_counts[kind] for kind in PII_PATTERNS),
            digest,
        )
        detected_labels = set(filter(None, results_by_id[doc_id].spans.split(",")))
        assert detected_labels >= set(strict_labels)
        assert sum(
            label.startswith("secret") for label in detected_labels
        ) == text.count('token = "')
        for kind, start, end in (
            label.split(":") for label in detected_labels - set(strict_labels)
        ):
            value = text[int(start) : int(end)]
            assert kind == "secret" or kind in {
                span[0] for span in expected_spans(value)
            }
            extra_span_count += 1
    assert extra_span_count


def test_model_has_high_precision_and_recall_on_unseen_examples():
    precision, recall = compute_precision_recall(
        surrogate_model(), generate_synthetic_examples(2000, seed=1)
    )
    assert precision > 0.97 and recall > 0.95


def test_redaction_depends_on_format_and_context(spark):
    expected = {
        "write to jo [at] example [dot] org today": "write to [EMAIL] today",
        "\U0001f600 zoé.roux@example.org": "\U0001f600 [EMAIL]",
        "ring (202) 555-0143 now": "ring [PHONE] now",
        "phone: 2025550143": "phone: [PHONE]",
        "invoice 2025550143": "invoice 2025550143",
        "ssn 078-05-1120.": "ssn [NATIONAL_ID].",
        "pay GB82 WEST 1234 5698 7654 32 soon": "pay [IBAN] soon",
        "from 2001:db8:85a3::8a2e:370:7334 at 10:30:05": "from [IP] at 10:30:05",
        'token = "3f786850e387550fdab836ed7e6dc881de23001b"': 'token = "[SECRET]"',
        "commit 3f786850e387550fdab836ed7e6dc881de23001b": (
            "commit 3f786850e387550fdab836ed7e6dc881de23001b"
        ),
        "look at example.com on 2024-01-15": "look at example.com on 2024-01-15",
        "+192.168.100.200 and a@b.cd": "[PHONE] and [EMAIL]",
    }
    redacted_df = redact_pii(
        create_documents_df(spark, list(enumerate(expected)))
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_trains_model_from_labelled_spans(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        (text, list(map(tuple, spans)) or None)
        for text, spans in generate_synthetic_examples(3000, 2)
    ]
    model = train_span_model(
        create_df(spark, schema, [*rows, (None, None)]), most_rows=2500
    )
    assert (
        min(compute_precision_recall(model, generate_synthetic_examples(500, seed=3)))
        > 0.9
    )


def test_boosted_trees_learn_xor_and_calibration_recovers_noise_rate():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    true_labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.1)
    margins = BoostedTrees.fit(
        features[:3000], noisy_labels[:3000], trees=20, depth=3
    ).margins(features[3000:])
    probabilities = np.interp(
        margins, *fit_isotonic_calibration(margins, noisy_labels[3000:])
    )
    assert ((margins > 0) == true_labels[3000:]).mean() > 0.97
    assert probabilities[true_labels[3000:]].mean() == pytest.approx(0.9, abs=0.03)


@pytest.mark.parametrize(
    "unit", ["x", "7", "7.", "a.", "a@", "+1", "1 ", "a:", "a at ", "a-", "a@b."]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    model = surrogate_model()
    start_time = time.process_time()
    model.find(["1" + unit * (100_000 // len(unit))])
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_row_counts(redact_pii(docs_df)) == collect_row_counts(docs_df)
    large_offset_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(None, "x " * 200_000 + "a@b.cd")] * 2]
    )
    spans = [row.spans for row in detect_pii(large_offset_df).collect()]
    assert (
        sorted(spans)
        == [[]] * len(EDGE_CASE_ROWS) + [[("email", 400_000, 400_006, None)]] * 2
    )


def test_handles_empty_input(spark):
    assert detect_pii(create_documents_df(spark, [])).isEmpty()
