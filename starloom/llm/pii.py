"""PII detection and redaction using boosted trees over candidate spans.

Emails, IPv4 addresses, card numbers and international phone numbers that match strict patterns are
always reported. Looser patterns generate additional, overlapping candidates, which the trees score
on format and context. Held-out examples calibrate the scores and set a threshold for each PII kind.
Overlaps are resolved by keeping the most probable candidate. Detection is one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.boosting import BoostedTrees, fit_isotonic_calibration
from starloom.llm.documents import doc_id, sanitize_text
from starloom.llm.pii_candidates import (
    CANDIDATE_PATTERNS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)
from starloom.llm.pii_examples import LabelledText, generate_synthetic_examples
from starloom.llm.tasks import distribute_library

# A span and its probability, which is None for a strict pattern match.
Finding = tuple[Span, float | None]

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double>>"


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with boosted trees, a calibration curve and a threshold per PII kind."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[LabelledText], precision: float = 0.98
    ) -> SpanModel:
        """Fit trees on two thirds of the examples and calibrate on the held-out third.

        Each kind uses the lowest threshold >= 0.5 that reaches `precision` on the held-out set.
        """
        train_features, train_labels, _ = _build_training_set(
            [e for i, e in enumerate(examples) if i % 3]
        )
        holdout_features, holdout_labels, kinds = _build_training_set(examples[::3])
        trees = BoostedTrees.fit(train_features, train_labels)
        margins = trees.margins(holdout_features)
        calibration = fit_isotonic_calibration(margins, holdout_labels)
        probs = np.interp(margins, *calibration)
        thresholds = {
            kind: _find_precision_threshold(
                probs[kinds == kind], holdout_labels[kinds == kind], precision
            )
            for kind in CANDIDATE_PATTERNS
        }
        return cls(trees, calibration, thresholds)

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by kind."""
        candidates = [find_candidate_spans(text) for text in texts]
        feature_rows = (
            features(text, span)
            for text, spans in zip(texts, candidates)
            for span in spans
        )
        probs = []
        while batch := list(islice(feature_rows, 10_000)):
            probs += np.interp(
                self.trees.margins(np.array(batch)), *self.calibration
            ).tolist()
        prob_iter = iter(probs)
        return [
            self._select(text, [(span, next(prob_iter)) for span in spans])
            for text, spans in zip(texts, candidates)
        ]

    def _select(self, text: str, scored_spans: list[Finding]) -> list[Finding]:
        strict_spans = find_strict_spans(text)
        findings: list[Finding] = [(span, None) for span in strict_spans]
        covered = np.zeros(len(text), bool)
        for span in strict_spans:
            covered[span.start : span.end] = True
        # An accented email address contains a strict match that starts after its last accent.
        strict_starts = {(span.kind, span.end): span.start for span in strict_spans}
        for span, prob in sorted(
            scored_spans, key=lambda s: (-s[1], s[0].start - s[0].end, s[0])
        ):
            span_mask = covered[
                span.start : strict_starts.get((span.kind, span.end), span.end)
            ]
            if (
                prob >= self.thresholds[span.kind]
                and len(span_mask)
                and not span_mask.any()
            ):
                span_mask[:] = True
                findings.append((span, prob))
        kinds = list(CANDIDATE_PATTERNS)
        return sorted(
            findings,
            key=lambda finding: (finding[0].start, kinds.index(finding[0].kind)),
        )


@cache
def surrogate_model() -> SpanModel:
    """Return the default model for unlabelled corpora, trained on synthetic examples."""
    return SpanModel.fit(generate_synthetic_examples())


def train_span_model(labelled_docs: DataFrame, most_rows: int = 20_000) -> SpanModel:
    """Fit a model on sentences or paragraphs with `text` and `spans` (`kind`, `start`, `end`).

    Samples up to `most_rows` distinct rows by hash. Null `spans` are treated as empty.
    """
    distinct_rows = labelled_docs.select(sanitize_text(), "spans").distinct()
    sample = distinct_rows.orderBy(xxhash64("text", "spans")).limit(most_rows).collect()
    return SpanModel.fit(
        [
            (text, [Span(s.kind, s.start, s.end) for s in spans or ()])
            for text, spans in sample
        ]
    )


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id` and PII `spans` (`kind`, `start`, `end`, `probability`) for each row.

    Offsets are zero-based, end-exclusive and in code points. Spans are sorted by start, then by
    kind. Strict matches have a null probability and may overlap. Ties between overlapping
    candidates go to the longer span. A null or empty text has no spans, and texts are never
    truncated. Rows are processed independently, so ids may be null or duplicated. Other columns
    are ignored, and empty input returns no rows.
    """
    spans = coalesce(_scan_for_pii(docs, model)["spans"], array().cast(_SPANS_SCHEMA))
    return docs.select(doc_id(), spans.alias("spans"))


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each `detect_pii` span in `text` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. All rows and other columns are
    preserved. Texts without spans, including nulls, are unchanged.
    """
    return docs.withColumn(
        "text", coalesce(_scan_for_pii(docs, model)["redacted"], "text")
    )


def _scan_for_pii(docs: DataFrame, model: SpanModel | None) -> Column:
    """Return a struct of `spans` and `redacted` text, or null if no PII is found.

    Only texts that match the prefilter are sent from the JVM to Python.
    """
    distribute_library(docs.sparkSession)
    model = model or surrogate_model()
    result_schema = StructType.fromDDL(f"spans {_SPANS_SCHEMA}, redacted string")

    @arrow_udf(result_schema)
    def scan_batch(column: pa.Array) -> pa.Array:
        texts = {
            row_idx: text for row_idx, text in enumerate(column.to_pylist()) if text
        }
        results = [None] * len(column)
        for (row_idx, text), findings in zip(
            texts.items(), model.find(list(texts.values()))
        ):
            if findings:
                spans = [(*span, prob) for span, prob in findings]
                results[row_idx] = (spans, _redact(text, findings))
        return pa.array(results, to_arrow_type(result_schema))

    return scan_batch(when(col("text").rlike(PREFILTER_PATTERN), sanitize_text()))


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for span, _ in findings:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _build_training_set(examples: Sequence[LabelledText]) -> tuple[np.ndarray, ...]:
    """Return candidate features, labels and kinds. Only exact span matches are positive."""
    candidates = [
        (features(text, span), span in labelled_spans, span.kind)
        for text, labelled_spans in examples
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("too few examples hold a candidate span")
    return tuple(map(np.array, zip(*candidates, strict=True)))


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique([0.5, *probs[probs > 0.5]]):
        selected_labels = labels[probs >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return np.inf
