"""Detect benchmark contamination in training documents, including edited or reworded copies.

Short word n-grams of the benchmark items serve as *seeds*. A first corpus scan identifies the rare
seeds, and a second extracts the passages around them. Passages are joined to items on the seed, and
each candidate pair is scored by local alignment. The corpus itself is never shuffled: a fixed-size
Bloom filter discards nearly all non-seed n-grams during the scans.

A seed's frequency is the number of distinct contexts and items it occurs in. A common phrase has
many contexts, while exact copies of a leak share one. Edited copies add contexts, so three kinds of
seed are kept regardless of frequency: those that occur mostly in one context, the rarest fraction
of each item's seeds, and the rarest seed in each sliding window of the minimum leak length. Only
seeds present in the corpus are ranked. A leak that quotes a full window is therefore detected no
matter how often it is duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starloom.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    sanitize_text,
    exclude_documents,
)
from starloom.llm.tasks import Columns, Workspace, persist_result, map_batches
from starloom.llm.words import (
    Words,
    as_arrays,
    as_lists,
    counts_to_bounds,
    hash_ngrams,
    concat_ranges,
)
from starloom.operators.joins import lookup

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Shifts applied to a seed's hash to derive its four Bloom filter bits and its 64-bit word index.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class DecontaminationConfig:
    """Seed selection settings and contamination thresholds.

    Attributes:
        rare_contexts: maximum number of contexts and items for a seed to count as rare.
        rarest_share: fraction of an item's seeds found in the corpus that is always kept,
            rarest first.
        leaked_share: a leak must score at least as high as an exact copy of this fraction of
            its item.
        fewest_words: lower bound on that threshold in words, capped at the item's length.
        enough_words: upper bound on that threshold in words, for items of any length.
        filter_words: size of the broadcast Bloom filter in 64-bit words, ideally greater than the
            number of seeds. Does not affect the result.
    """

    seed_words: int = 3
    rare_contexts: int = 32
    rarest_share: float = 0.25
    leaked_share: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13
    filter_words: int = 1 << 20

    @property
    def stretch_seeds(self) -> int:
        """The number of seeds in a sliding window of the minimum leak length."""
        return max(min(self.fewest_words, self.enough_words) - self.seed_words + 1, 1)

    def least_score(self, item_length: Column) -> Column:
        required_words = greatest(
            item_length * self.leaked_share, lit(self.fewest_words)
        )
        return MATCH * least(required_words, item_length, lit(self.enough_words))


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Flag documents that contain leaked benchmark items.

    Returns one row per input row with `doc_id`, `contaminated`, `n_items` (the number of leaked
    items), and the best match's `item_id`, `score`, `similarity` (1 for an exact copy),
    `start_word` and `end_word`.

    `items` must have `item_id` and `text`. Words are lowercased runs of letters and digits. Null
    text is treated as empty, and a text or item shorter than a seed never matches. Texts are never
    truncated. Score ties go to the lowest `item_id`, and items with identical text are deduplicated
    to their lowest `item_id`. Duplicate rows each get their document's result, and ids may be null.
    Other columns are ignored. If `items` is empty, no document is flagged; if `docs` is empty, the
    result is empty.
    """
    return lookup(
        select_keyed_texts(docs).drop("text"),
        _find_contaminated_docs(docs, items, config),
        DOC_KEY,
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination` and return the rest unchanged."""
    return exclude_documents(docs, _find_contaminated_docs(docs, items, config))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage.

    Only one row of the dynamic programming matrix is kept. Each cell packs its score into the high
    bits and its start offset into the low bits, so taking a maximum also propagates the start. Gaps
    within a row are resolved with a cumulative maximum.
    """
    score_scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * score_scale)
    row, best = initial_row, initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // score_scale))
    return *divmod(int(best[end]), score_scale), end


def _find_contaminated_docs(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return `n_items` and the `best` match for each contaminated document."""
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        items, metrics = workspace.save_measured(
            _hash_items(items, config), longest=F.max("size")
        )
        seeds = workspace.save(_select_rare_seeds(items, texts, config))
        passages = workspace.save(
            _extract_seed_passages(
                texts, seeds, _search_radius(metrics["longest"] or 0), config
            )
        )
        alignments = _align_candidates(
            workspace.save(_generate_candidates(passages, seeds, items, config)), items
        )
        similarity = (col("score") / (MATCH * col("size"))).alias("similarity")
        leak = struct("item_id", "score", similarity, "start_word", "end_word")
        return persist_result(
            alignments.filter(col("score") >= config.least_score(col("size")))
            .groupBy(DOC_KEY)
            .agg(
                count_distinct("item").alias("n_items"),
                min_by(leak, struct(-col("score"), leak)).alias("best"),
            )
        )


def _search_radius(item_length):
    """Return the search radius around a seed, in words, allowing one insertion per item word."""
    return 2 * item_length


def _normalize_words(texts: pa.StringArray) -> Words:
    """Split texts into lowercase alphanumeric words, normalizing each distinct word only once."""
    raw_words = Words.split(texts)
    lowercased = pc.utf8_lower(raw_words.vocabulary)
    parts = Words.split(pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " "))
    counts = parts.lengths[raw_words.codes]
    codes = parts.codes[concat_ranges(parts.bounds[raw_words.codes], counts)]
    return Words(parts.vocabulary, codes, counts_to_bounds(counts)[raw_words.bounds])


def _hash_items(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        words = _normalize_words(batch["text"])
        hashes = words.hashes()
        starts, counts = words.window_starts(config.seed_words)
        seeds = as_lists(
            hash_ngrams(hashes, config.seed_words)[starts], counts_to_bounds(counts)
        )
        item_words = as_lists(hashes.view(np.int64), words.bounds)
        return [batch["item_id"], words.lengths, item_words, seeds]

    distinct_items = items.groupBy(sanitize_text()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    schema = "item_id long, size int, item_words array<long>, seeds array<long>"
    hashed_items = map_batches(distinct_items, hash_batch, schema)
    return hashed_items.withColumn("item", monotonically_increasing_id())


def _build_seed_bloom_filter(seeds: DataFrame, size: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter that sets four bits of one 64-bit word per seed."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    block_index = shiftrightunsigned("seed", _WORD_SHIFT) % size
    block_masks = seeds.groupBy(block_index).agg(bit_or(expr(bitmask_sql))).toArrow()
    blocks = np.zeros(size, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(blocks)


@dataclass(frozen=True)
class _SeedMatches:
    """The n-grams in a batch of texts that pass the seed Bloom filter."""

    bounds: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    seeds: np.ndarray

    @classmethod
    def find(
        cls, texts: pa.StringArray, bloom: np.ndarray, seed_words: int
    ) -> _SeedMatches:
        words = _normalize_words(texts)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, seed_words)
        blocks = bloom[
            ((ngrams.view(np.uint64) >> _WORD_SHIFT) % len(bloom)).view(np.int64)
        ]
        positions = np.flatnonzero(blocks)
        bitmasks = reduce(
            or_, (1 << (ngrams[positions] >> shift & 63) for shift in _BIT_SHIFTS)
        )
        positions = positions[blocks[positions] & bitmasks == bitmasks]
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = positions + seed_words <= words.bounds[rows + 1]
        rows, positions = rows[in_bounds], positions[in_bounds]
        return cls(
            words.bounds, hashes.view(np.int64), rows, positions, ngrams[positions]
        )

    def word_at(self, offset: int) -> np.ndarray:
        """Return the hash of the word at `offset` from each hit, or 0 if outside the hit's text."""
        indices = self.positions + offset
        in_bounds = (indices >= self.bounds[self.rows]) & (
            indices < self.bounds[self.rows + 1]
        )
        return self.hashes.take(indices, mode="clip") * in_bounds


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    seeds = items.select(explode(array_distinct("seeds")).alias("seed"))
    bloom = _build_seed_bloom_filter(seeds, config.filter_words)

    def find_contexts(batch: pa.RecordBatch) -> Columns:
        hits = _SeedMatches.find(batch["text"], bloom.value, config.seed_words)
        return [hits.seeds, hits.word_at(-1) - 3 * hits.word_at(config.seed_words)]

    occurrences = map_batches(
        texts.select("text"), find_contexts, "seed long, context long"
    )
    context_counts = occurrences.groupBy("seed", "context").agg(count("*").alias("n"))
    frequencies = (
        context_counts.unionByName(seeds, allowMissingColumns=True)
        .groupBy("seed")
        .agg(
            count("*").alias("contexts"),
            F.sum("n").alias("n"),
            F.max("n").alias("most"),
        )
        .filter("n > 0")
    )
    seed_positions = items.select(
        "item", "size", posexplode("seeds").alias("place", "seed")
    )
    item_window = Window.partitionBy("item")
    max_offset = config.stretch_seeds - 1
    rarity_key = struct("contexts", "seed")
    # Assign each seed to every sliding window that contains it, keyed by the window's start.
    last_window_start = greatest(col("size") - config.seed_words - max_offset, lit(0))
    window_starts = sequence(
        greatest(col("place") - max_offset, lit(0)), least("place", last_window_start)
    )
    return (
        lookup(seed_positions, frequencies, "seed", "inner")
        .withColumn("rank", percent_rank().over(item_window.orderBy("contexts")))
        .withColumn("stretch", explode(window_starts))
        .withColumn(
            "rarest", F.min(rarity_key).over(Window.partitionBy("item", "stretch"))
        )
        .filter(
            (col("contexts") <= config.rare_contexts)
            | (2 * col("most") >= col("n"))
            | (col("rank") <= config.rarest_share)
            | (col("seed") == col("rarest.seed"))
        )
        .select("seed", "item", "size")
        .distinct()
    )


def _extract_seed_passages(
    texts: DataFrame, seeds: DataFrame, radius: int, config: DecontaminationConfig
) -> DataFrame:
    """Extract the `words` and seeds within `radius` of each hit, merging overlapping passages."""
    bloom = _build_seed_bloom_filter(seeds, config.filter_words)

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        hits = _SeedMatches.find(batch["text"], bloom.value, config.seed_words)
        follows_gap = np.diff(hits.positions, prepend=0) > 2 * radius
        first_hits = np.flatnonzero(follows_gap | (np.diff(hits.rows, prepend=-1) > 0))
        bounds = np.append(first_hits, len(hits.rows))
        rows = hits.rows[first_hits]
        starts = np.maximum(hits.positions[first_hits] - radius, hits.bounds[rows])
        lengths = (
            np.minimum(hits.positions[bounds[1:] - 1] + radius, hits.bounds[rows + 1])
            - starts
        )
        return [
            *batch.select(DOC_KEY).take(rows).columns,
            starts - hits.bounds[rows],
            as_lists(
                hits.hashes[concat_ranges(starts, lengths)], counts_to_bounds(lengths)
            ),
            as_lists(hits.seeds, bounds),
            as_lists(hits.positions - np.repeat(starts, np.diff(bounds)), bounds),
        ]

    schema = (
        "doc_order long, text_hash long, start long, words array<long>, "
        "seed array<long>, position array<int>"
    )
    return map_batches(texts, extract_passages, schema).withColumn(
        "passage", monotonically_increasing_id()
    )


def _generate_candidates(
    passages: DataFrame,
    seeds: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    """Pair each item with the segment of each passage that surrounds the item's seeds.

    Segments that share too few words with the item to reach the score threshold are pruned before
    alignment.
    """
    hits = passages.select("passage", inline(arrays_zip("seed", "position")))
    radius = _search_radius(col("size"))
    pairs = (
        lookup(hits, seeds, "seed", "inner")
        .groupBy("passage", "item")
        .agg(
            greatest(F.min(col("position") - radius), lit(0)).alias("low"),
            F.max(col("position") + radius).alias("high"),
        )
    )
    segments = lookup(pairs, passages, "passage", "inner").selectExpr(
        *DOC_KEY,
        "item",
        "start + low AS start",
        "slice(words, low + 1, high - low) AS words",
    )
    shared_word_count = F.size(
        F.filter("item_words", lambda word: array_contains("words", word))
    )
    return (
        lookup(segments, items.drop("seeds"), "item", "inner")
        .filter(MATCH * shared_word_count >= config.least_score(col("size")))
        .select(*segments.columns, xxhash64("words").alias("part"))
    )


def _align_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each candidate's best alignment, aligning each distinct (item, segment) pair once."""

    def align_batch(batch: pa.RecordBatch) -> Columns:
        sequences = as_arrays(batch["item_words"]), as_arrays(batch["words"])
        passthrough_columns = batch.select(["item", "part", "item_id", "size"]).columns
        return [
            *passthrough_columns,
            *np.array(list(map(smith_waterman, *sequences))).T,
        ]

    distinct_candidates = candidates.select("item", "part", "words").distinct()
    alignments = map_batches(
        lookup(distinct_candidates, items.drop("seeds"), "item", "inner"),
        align_batch,
        "item long, part long, item_id long, size int, score long, low long, high long",
    )
    return lookup(
        candidates.drop("words"), alignments, ["item", "part"], "inner"
    ).withColumns(
        {
            "start_word": col("start") + col("low"),
            "end_word": col("start") + col("high"),
        }
    )
