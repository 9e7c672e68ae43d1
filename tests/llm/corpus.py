"""Synthetic documents and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.shop import create_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "doc_order",
    "text_hash",
    "row",
    "words",
    "kept",
    "n_words",
    "spans",
    "score",
    "length",
    "ids",
    "stratum",
    "node",
    "start",
    "content",
    "n_tokens",
    "held_out",
    "item_id",
    "a.b",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_random_words(
    text: str, num_edits: int, seed: int, vocabulary: int = 5000
) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    tokens, rng = text.split(" "), random.Random(seed)
    for word in generate_text(-seed - 10**6, num_edits, vocabulary).split():
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


# Nulls, blank and very long texts, duplicate rows, a duplicate ID, and unusual characters.
EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "  oNE\n"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (7, generate_text(2, 70)),
    (7, generate_text(3, 80)),
    (None, generate_text(4, 90)),
    (
        -8,
        "É é\u00a0nbsp \u2003em \x1c \x85 \x00 \U0001f600 中文 ▁ </s> <|endoftext|>  end",
    ),
    (9, generate_text(5, 120_000)),
    (10, "x" * 200_000),
    (2**62, "ha " * 3000),
]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' own."""
    constants = {
        "lang": "en",
        "source": None,
        **dict.fromkeys(CONFLICTING_COLUMNS, "extra"),
    }
    extra_columns = [
        lit(value).cast("string").alias(name) for name, value in constants.items()
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows)
    return docs_df.select(
        "*", length("text").cast("long").alias("n_chars"), *extra_columns
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(lower(text))
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def expected_duplicate_groups(rows: Rows) -> list[tuple]:
    """Return `doc_id`, shingle count and lowest connected ID, using exact Jaccard similarity."""
    sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(rows))]
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        if b not in groups[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(
            sets[a] | sets[b]
        ):
            groups[a] |= groups[b]
            for i in groups[b]:
                groups[i] = groups[a]
    member_ids = [{rows[i][0] for i in group} - {None} for group in groups]
    return [
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, sets, member_ids)
    ]


def expected_repeat_removal(rows: Rows, ngram_size: int = 20) -> list[tuple]:
    """Remove previously seen n-grams. Return `doc_id`, word count, removed count and final text."""
    seen_ngrams, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        tokens, removed_positions = words(row[1]), set()
        for start in range(len(tokens) - ngram_size + 1):
            ngram = tuple(tokens[start : start + ngram_size])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + ngram_size))
            seen_ngrams.add(ngram)
        deduplicated_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        results[row] = (row[0], len(tokens), len(removed_positions), deduplicated_text)
    return [results[row] for row in rows]
