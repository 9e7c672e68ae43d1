"""Train a class-based bigram model (Brown et al., 1992) and score documents by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

Tokens are ASCII-lowercased words, plus one end token per text. Initial clustering runs on *units*
to keep the bigram matrix a fixed size: each of the most frequent words is its own unit, and all
other words are bucketed by suffix. Exchange clustering then refines the class of every training
word using its own contexts, so only unseen words fall back to their suffix's class. Word counts and
classes stay in a DataFrame: a bounded set of the most frequent words (the head) is broadcast, and
the remaining words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    when,
)

from starloom.llm.documents import doc_id, sanitize_text
from starloom.llm.tasks import (
    Columns,
    Workspace,
    persist_result,
    map_batches,
    map_partition_batches,
)
from starloom.llm.word_blocks import (
    PAIR_BLOCK_SCHEMA,
    WORD_BLOCK_SCHEMA,
    ShardLayout,
    sum_cell_counts,
    partition_by_shard,
    merge_pairs,
)
from starloom.llm.word_classes import exchange_clustering
from starloom.llm.word_exchange import refine_word_classes
from starloom.llm.words import Words, as_bytes, as_lists, counts_to_bounds, from_bytes
from starloom.operators.joins import lookup

# Words are never empty, so the empty string is a safe end-of-text token.
END_TOKEN = ""

_SUFFIX_CHARS = 3
_MAX_HEAD_WORD_LENGTH = 48
_MIN_HASHED_KEY = 1 << 62


@dataclass(frozen=True)
class ClassModelConfig:
    """Model size and smoothing settings.

    Attributes:
        word_units, ending_units: number of frequent words and of suffix buckets clustered to
            determine each word's initial class.
        passes: maximum number of exchange passes, first over the units and then over all words.
        discount: amount subtracted from each seen word's count and reserved for the unseen words
            of its class.
        head_words: maximum number of words whose counts are broadcast. Word units are chosen from
            these words.
        shard_tokens: number of training tokens per vocabulary shard. Does not affect the result.
    """

    classes: int = 48
    word_units: int = 1279
    ending_units: int = 768
    passes: int = 6
    discount: float = 0.75
    head_words: int = 250_000
    shard_tokens: int = 500_000


@dataclass(frozen=True)
class Lexicon:
    """The end token followed by the most frequent words in descending order, with their counts."""

    words: pa.StringArray
    counts: np.ndarray
    word_units: int
    ending_units: int

    @property
    def units(self) -> int:
        return 1 + self.word_units + self.ending_units

    @cached_property
    def _places(self) -> dict[str, int]:
        return {
            word: index
            for index, word in enumerate(self.words.to_numpy(zero_copy_only=False))
        }

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and its lexicon index (-1 if absent)."""
        indices = map(
            self._places.get, words.to_numpy(zero_copy_only=False), repeat(-1)
        )
        indices = np.fromiter(indices, np.int64, len(words))
        has_own_unit = (indices >= 0) & (indices <= self.word_units)
        return (
            np.where(has_own_unit, indices, 1 + self.word_units + self.endings(words)),
            indices,
        )

    def keys(self, words: pa.StringArray, indices: np.ndarray) -> np.ndarray:
        """Return each word's integer key: its lexicon index or, if absent, a hash above all indices."""
        keys = indices.copy()
        rare_words = words.filter(keys < 0)
        hashes = Words(
            rare_words, np.arange(len(rare_words)), counts_to_bounds([len(rare_words)])
        ).hashes()
        keys[keys < 0] = _MIN_HASHED_KEY + hashes % _MIN_HASHED_KEY
        return keys

    def endings(self, words: pa.StringArray) -> np.ndarray:
        encoded = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
        suffixes = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = [crc32(suffix.encode()) for suffix in suffixes]
        return (
            np.array(hashes, np.int64)[encoded.indices.to_numpy()] % self.ending_units
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    Attributes:
        counts: `word`, `n` and `class` for every distinct training token.
        head_classes: class of each word in the lexicon.
        unit_classes: class of each unit, used for initialization and for unseen words.
        transitions: log10 P(column's class | row's class).
        class_tokens, class_words: total and distinct training token counts per class.
    """

    counts: DataFrame
    lexicon: Lexicon
    head_classes: np.ndarray
    unit_classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    discount: float


def train_class_model(
    docs: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Train a model by counting words and bigrams and clustering the full vocabulary.

    Every row is counted, including duplicates. Null text is treated as empty. Empty input produces
    a model with an empty vocabulary.
    """
    texts = docs.select(sanitize_text())
    with Workspace(docs.sparkSession) as workspace:
        counts, metrics = workspace.save_measured(
            _count_words(texts), tokens=F.sum("n")
        )
        lexicon = _build_lexicon(counts, config)
        shards = ShardLayout(
            1 + (metrics["tokens"] or 0) // config.shard_tokens, len(lexicon.words)
        )
        pair_blocks = workspace.save(
            merge_pairs(_build_pair_blocks(texts, lexicon, shards))
        )
        unit_bigrams = sum_cell_counts(pair_blocks, lexicon.units**2).reshape(
            lexicon.units, lexicon.units
        )
        unit_classes = exchange_clustering(unit_bigrams, config.classes, config.passes)

        initial_classes = workspace.save(
            _with_initial_classes(counts, lexicon, unit_classes)
        )
        word_blocks = _build_word_blocks(initial_classes, shards)
        clustering = refine_word_classes(
            pair_blocks, word_blocks, shards, config.classes, config.passes, workspace
        )
        counts = persist_result(
            initial_classes.join(clustering.word_classes(), "key").select(
                "word", "n", "class"
            )
        )

    class_bigrams = clustering.bigrams
    class_tokens = class_bigrams.sum(axis=0)
    # Smooth each row towards the class frequencies, adding as many pseudocounts as there are classes.
    smoothed = (
        class_bigrams + config.classes * (class_tokens + 1) / (class_tokens + 1).sum()
    )
    transitions = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))
    return ClassModel(
        counts,
        lexicon,
        clustering.head_classes,
        unit_classes,
        transitions,
        class_tokens,
        clustering.class_words,
        config.discount,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `train_tokens` and three scores.

    `score` is the log10 probability of the full, untruncated text, and `perplexity` is per token.
    `base_score` is the log10 probability under a baseline unigram model with add-one smoothing.

    All unseen words of a class are modeled as a single event. Null or empty text contains only the
    end token. Rows are scored independently, so ids may be null or duplicated. Other columns are
    ignored, and empty input produces an empty result.
    """
    train_tokens = int(model.class_tokens.sum())
    vocab_size = int(model.class_words.sum())
    unseen_log_counts = np.log10(model.discount * model.class_words + 1)
    with Workspace(docs.sparkSession) as workspace:
        head_scores = _score_head_words(
            docs.select(doc_id(), sanitize_text()), model, unseen_log_counts
        )
        head_scores = workspace.save(
            head_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_words = head_scores.select(
            "row", inline(arrays_zip("word", "place", "guess"))
        )
        fallback_log_count = lit(unseen_log_counts.tolist())[col("guess")]
        is_reassigned = col("class") != col("guess")
        # A document's rare words are spread across tasks, so map-side aggregation would gain little.
        rare_scores = (
            lookup(rare_words, model.counts, "word")
            .repartition("row")
            .groupBy("row")
            .agg(
                count("n").alias("rare_known"),
                F.sum(log10(col("n") + 1)).alias("rare_base"),
                F.sum(
                    coalesce(log10(col("n") - model.discount), fallback_log_count)
                ).alias("rare"),
                collect_list(when(is_reassigned, struct("place", "class"))).alias(
                    "moved"
                ),
            )
        )
        scores = head_scores.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + nvl(rare_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"base + nvl(rare_base, 0) - n_tokens * log10({train_tokens + vocab_size + 1}) AS base_score",
            "score + nvl(rare, 0) AS score",
            "classes",
            "nvl(moved, array()) AS moved",
        )
        scores = _add_transition_scores(scores, model)
        return persist_result(
            scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
        )


def _tokenize(texts: pa.StringArray) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        counts_to_bounds(words.lengths + 1),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        return [tokens.vocabulary, np.bincount(tokens.codes)]

    partial_counts = map_batches(texts, count_batch, "word string, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_lexicon(counts: DataFrame, config: ClassModelConfig) -> Lexicon:
    """Build a lexicon of the most frequent words.

    Words are bucketed by log frequency, and the top buckets that fit within `head_words` are kept.
    """
    bucketed = counts.filter(col("word") != END_TOKEN).withColumn(
        "band", floor(4 * log2("n"))
    )
    histogram = bucketed.groupBy("band").count().toArrow()
    buckets, sizes = (column.to_numpy() for column in histogram.columns)
    exceeds_limit = np.cumsum(np.bincount(buckets, sizes)[::-1]) > config.head_words
    is_head_word = (col("band") >= int(exceeds_limit.sum())) & (
        length("word") <= _MAX_HEAD_WORD_LENGTH
    )
    head = bucketed.filter(is_head_word).select("word", "n").toArrow()
    head = head.sort_by([("n", "descending"), ("word", "ascending")])
    n_texts = (
        counts.filter(col("word") == END_TOKEN).agg(expr("nvl(sum(n), 0)")).first()[0]
    )

    return Lexicon(
        pa.concat_arrays(
            [pa.array([END_TOKEN], head["word"].type), *head["word"].chunks]
        ),
        np.concatenate([[n_texts], head["n"].to_numpy()]),
        min(config.word_units, head.num_rows),
        config.ending_units,
    )


def _with_initial_classes(
    counts: DataFrame, lexicon: Lexicon, unit_classes: np.ndarray
) -> DataFrame:
    lexicon_broadcast = counts.sparkSession.sparkContext.broadcast(lexicon)

    def assign_classes(batch: pa.RecordBatch) -> Columns:
        units, indices = lexicon_broadcast.value.look_up(batch["word"])
        return [
            *batch.columns,
            lexicon_broadcast.value.keys(batch["word"], indices),
            unit_classes[units],
        ]

    return map_batches(
        counts, assign_classes, "word string, n long, key long, start short"
    )


def _build_word_blocks(initial_classes: DataFrame, shards: ShardLayout) -> DataFrame:
    def partition_batch(batch: pa.RecordBatch) -> Columns:
        keys, classes = (column.to_numpy() for column in batch.columns)
        return [
            *partition_by_shard(
                shards.of(keys), key=keys, start=classes, own=classes
            ).values()
        ]

    return map_batches(
        initial_classes.select("key", "start"), partition_batch, WORD_BLOCK_SCHEMA
    )


def _build_pair_blocks(
    texts: DataFrame, lexicon: Lexicon, shards: ShardLayout
) -> DataFrame:
    """Count word pairs and unit bigrams in a single pass over the texts."""
    n_units = lexicon.units
    lexicon_broadcast = texts.sparkSession.sparkContext.broadcast(lexicon)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unit_bigrams = np.zeros(n_units * n_units, np.int64)
        for batch in batches:
            tokens = _tokenize(batch["text"])
            units, indices = lexicon_broadcast.value.look_up(tokens.vocabulary)
            # The previous text's end token acts as the start token, wrapping around for the first text.
            left = np.roll(tokens.codes, 1)
            right = tokens.codes
            np.add.at(unit_bigrams, units[left] * n_units + units[right], 1)
            keys = lexicon_broadcast.value.keys(tokens.vocabulary, indices)
            yield [*shards.pair_blocks(keys, left, right).values()]
        yield [*shards.cell_blocks(unit_bigrams).values()]

    return map_partition_batches(texts, count_bigrams, PAIR_BLOCK_SCHEMA)


def _score_head_words(
    texts: DataFrame, model: ClassModel, unseen_log_counts: np.ndarray
) -> DataFrame:
    """Sum the score terms of words in the lexicon and collect the other words for a later join.

    In `classes`, words outside the lexicon get a provisional class (`guess`) based on their suffix.
    """
    head_broadcast = texts.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.head_classes)
    )
    unit_classes = model.unit_classes
    discount = model.discount

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens, (lexicon, head_classes) = _tokenize(batch["text"]), head_broadcast.value
        units, indices = lexicon.look_up(tokens.vocabulary)
        is_rare = indices < 0
        classes = np.where(is_rare, unit_classes[units], head_classes[indices])
        counts = np.where(is_rare, 0, lexicon.counts[indices])
        log_counts = np.where(
            counts > 0,
            np.log10(np.maximum(counts, 1) - discount),
            unseen_log_counts[classes],
        )
        log_counts[is_rare] = 0
        class_sequence = classes[tokens.codes]
        terms = (
            (counts > 0).astype(np.int64)[tokens.codes],
            np.log10(counts + 1)[tokens.codes],
            log_counts[tokens.codes],
        )
        rare_positions = np.flatnonzero(is_rare[tokens.codes])
        rare_bounds = np.searchsorted(rare_positions, tokens.bounds)
        text_starts = np.repeat(tokens.bounds[:-1], np.diff(rare_bounds))
        return [
            batch["doc_id"],
            tokens.lengths,
            *(np.add.reduceat(term, tokens.bounds[:-1]) for term in terms),
            as_lists(tokens.vocabulary.take(tokens.codes[rare_positions]), rare_bounds),
            as_lists(rare_positions - text_starts, rare_bounds),
            as_lists(class_sequence[rare_positions], rare_bounds),
            as_bytes(class_sequence, tokens.bounds, np.int16),
        ]

    return map_batches(
        texts,
        score_batch,
        "doc_id long, n_tokens long, n_known long, base double, score double, "
        "word array<string>, place array<int>, guess array<int>, classes binary",
    )


def _add_transition_scores(scores: DataFrame, model: ClassModel) -> DataFrame:
    """Apply the corrections in `moved` to `classes`, then add the class transition terms to `score`."""
    transition_scores = model.transitions - np.log10(model.class_tokens + 1)

    def add_transitions(batch: pa.RecordBatch) -> Columns:
        *passthrough_columns, score, classes, corrections = batch.columns
        class_sequence, bounds = from_bytes(classes, np.int16)
        class_sequence = class_sequence.copy()
        positions, corrected_classes = (
            field.to_numpy() for field in corrections.flatten().flatten()
        )
        class_sequence[
            np.repeat(bounds[:-1], pc.list_value_length(corrections).to_numpy())
            + positions
        ] = corrected_classes
        terms = transition_scores[np.roll(class_sequence, 1), class_sequence]
        return [
            *passthrough_columns,
            score.to_numpy() + np.add.reduceat(terms, bounds[:-1]),
        ]

    return map_batches(
        scores,
        add_transitions,
        "doc_id long, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
