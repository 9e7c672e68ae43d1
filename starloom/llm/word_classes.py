"""Exchange clustering (Kneser and Ney, 1993) on a fixed-size bigram count matrix."""

import numpy as np

# `gain_bounds` is finite only for words whose count in every context is at most this value.
_SMALL_COUNT = 4
_ROUNDING_MARGIN = 0.1


def exchange_clustering(bigrams: np.ndarray, classes: int, passes: int) -> np.ndarray:
    """Assign each unit a class by greedily maximizing the class bigram model's likelihood.

    `bigrams[u, v]` counts unit `v` following unit `u`. Class 0 is reserved for unit 0, the text
    boundary token. Classes are initialized round-robin by descending frequency. Each pass moves one
    unit at a time to its best class, until convergence or for at most `passes` passes.
    """
    frequency = bigrams.sum(axis=0)
    by_frequency = 1 + np.argsort(-frequency[1:], kind="stable")
    assignments = np.zeros(len(bigrams), np.int64)
    assignments[by_frequency] = 1 + np.arange(len(by_frequency)) % (classes - 1)
    class_bigrams = count_class_bigrams(bigrams, assignments, classes)
    incoming = np.ascontiguousarray(bigrams.T)

    for _ in range(passes):
        previous = assignments.copy()
        for unit in by_frequency[frequency[by_frequency] > 0]:
            source = assignments[unit]
            self_loops = bigrams[unit, unit]
            after = np.bincount(assignments, bigrams[unit], classes)
            before = np.bincount(assignments, incoming[unit], classes)
            after[source] -= self_loops
            before[source] -= self_loops
            _add_unit_to_class(class_bigrams, source, -after, -before, -self_loops)
            gains = _insertion_gains(class_bigrams, after, before, self_loops)
            best = 1 + gains[1:].argmax()
            if gains[best] > gains[source]:
                assignments[unit] = best
            _add_unit_to_class(
                class_bigrams, assignments[unit], after, before, self_loops
            )
        if (assignments == previous).all():
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    membership = np.eye(classes)[assignments]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the part of the corpus log likelihood that depends on the class bigram counts."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=0)).sum()


def move_gains(
    class_bigrams: np.ndarray,
    assignments: np.ndarray,
    word: np.ndarray,
    cell: np.ndarray,
    n: np.ndarray,
) -> np.ndarray:
    """Compute the log likelihood gain of moving each word to each class, holding the others fixed.

    `assignments` holds each word's current class in `class_bigrams`. `word`, `cell` and `n` form a
    sparse (COO) matrix of context counts, sorted by ascending `word`. With k classes, cell c counts
    other words of class c that follow the word, cell k + c counts those that precede it, and cell
    2k counts self-loops (the word following itself).
    """
    classes = len(class_bigrams)
    class_totals = class_bigrams.sum(axis=0)
    rows = np.arange(len(assignments))
    source = assignments[word]
    target = cell % classes
    context_totals = np.vstack(
        [class_bigrams.T, class_bigrams, class_bigrams.diagonal()]
    )
    counts = np.zeros((len(assignments), len(context_totals)))
    counts[word, cell] = n

    # Most words are rare and share the same small counts, so compute each distinct term only once.
    terms, term_idx = np.unique(n * len(context_totals) + cell, return_inverse=True)
    insertion_gains = _n_log_n_delta(
        context_totals[terms % len(context_totals)],
        terms[:, None] // len(context_totals),
    )
    gains = np.add.reduceat(insertion_gains[term_idx], np.searchsorted(word, rows))
    frequencies = counts[:, classes:].sum(axis=1)
    unique_frequencies, frequency_idx = np.unique(frequencies, return_inverse=True)
    gains -= (
        2 * _n_log_n_delta(class_totals, unique_frequencies[:, None])[frequency_idx]
    )
    removal_gains = np.bincount(
        word, _n_log_n_delta(context_totals[cell, source], -n)
    ) - 2 * _n_log_n_delta(class_totals[assignments], -frequencies)
    gains += removal_gains[:, None]

    # Correct for multiple updates to one bigram where the two classes' rows and columns intersect.
    after = counts[word, target]
    before = counts[word, classes + target]
    self_loops = counts[:, -1]
    after_source = counts[rows, assignments]
    before_source = counts[rows, classes + assignments]
    gains[word, target] += (
        _interaction_term(class_bigrams[target, target], after, before)
        + _interaction_term(
            class_bigrams[target, target], after + before, self_loops[word]
        )
        + _interaction_term(class_bigrams[target, source], after_source[word], -before)
        + _interaction_term(class_bigrams[source, target], before_source[word], -after)
    )
    source_correction = _interaction_term(
        class_bigrams[assignments, assignments], -after_source, -before_source
    )
    gains += (
        source_correction
        + _interaction_term(
            class_bigrams[assignments, assignments],
            -after_source - before_source,
            -self_loops,
        )
    )[:, None]
    gains[rows, assignments] = 0
    return gains


def gain_bounds(
    class_bigrams: np.ndarray,
    assignments: np.ndarray,
    word: np.ndarray,
    cell: np.ndarray,
    n: np.ndarray,
) -> np.ndarray:
    """Compute cheap upper bounds on `move_gains`: tight for rare words and infinite otherwise.

    When a count x changes by d, the change in x log x is at least its first-order approximation and
    exceeds it by at most d * d / x. At most three of a word's counts affect the same bigram.
    """
    classes = len(class_bigrams)
    context_totals = np.maximum(
        np.vstack([class_bigrams.T, class_bigrams, class_bigrams.diagonal()]), 1
    )
    slopes = np.log(context_totals)
    slack = 3 * _SMALL_COUNT / context_totals
    slopes[classes:] -= 2 * np.log(np.maximum(class_bigrams.sum(axis=0), 1 / np.e))
    counts = np.zeros((len(assignments), len(context_totals) + 1), np.float32)
    counts[word, cell] = n
    counts[:, -1] = _ROUNDING_MARGIN + np.bincount(
        word, n * (slack - slopes)[cell, assignments[word]]
    )
    bounds = counts @ np.vstack([slopes + slack, np.ones(classes)], dtype=np.float32)
    bounds[word[n > _SMALL_COUNT]] = np.inf
    return bounds


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _interaction_term(
    counts: np.ndarray, delta_a: np.ndarray, delta_b: np.ndarray
) -> np.ndarray:
    """Return the joint effect of two count updates on n log n, minus their individual effects."""
    result = np.zeros(len(counts))
    nonzero = np.flatnonzero(delta_a * delta_b)
    counts = counts[nonzero]
    delta_a = delta_a[nonzero]
    delta_b = delta_b[nonzero]
    result[nonzero] = _n_log_n_delta(counts + delta_a, delta_b) - _n_log_n_delta(
        counts, delta_b
    )
    return result


def _add_unit_to_class(
    class_bigrams: np.ndarray,
    target: int,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[target] += after
    class_bigrams[:, target] += before
    class_bigrams[target, target] += self_loops


def _insertion_gains(
    class_bigrams: np.ndarray, after: np.ndarray, before: np.ndarray, self_loops: float
) -> np.ndarray:
    """Compute the log likelihood gain of inserting an unassigned unit into each class."""
    baseline = _n_log_n(class_bigrams)
    within_class = class_bigrams.diagonal()
    row_gains = _n_log_n(class_bigrams + after) - baseline
    column_gains = _n_log_n(class_bigrams + before[:, None]) - baseline
    off_diagonal = row_gains.sum(axis=1) + column_gains.sum(axis=0)
    off_diagonal -= row_gains.diagonal() + column_gains.diagonal()
    diagonal = (
        _n_log_n(within_class + after + before + self_loops) - baseline.diagonal()
    )
    class_totals = class_bigrams.sum(axis=0) + after
    return (
        off_diagonal
        + diagonal
        - 2
        * (_n_log_n(class_totals + before.sum() + self_loops) - _n_log_n(class_totals))
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
