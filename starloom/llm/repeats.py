"""Remove passages that occur earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content. The
*anchor* of a window is its minimizer: the minimum hash of its short n-grams. Equal windows have
equal anchors, and consecutive windows usually share an anchor and are grouped into a *passage*.
Passages with a unique anchor cannot be duplicates. The rest are partitioned by anchor; each shard
indexes its passages, queries the index with them, and reports long enough matches to earlier text.

Hashes are used only for partitioning; matching compares the actual words.

Skewed anchors are salted into buckets of bounded size, called *lanes*. Each lane is deduplicated
independently, and the remaining windows are compared across lanes in another pass with fewer lanes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.documents import DOC_KEY, select_keyed_texts, with_text
from starloom.llm.fm_index import SEPARATOR, FMIndex
from starloom.llm.tasks import (
    Columns,
    Workspace,
    persist_result,
    map_batches,
    map_partition_batches,
)
from starloom.llm.words import (
    Words,
    as_lists,
    counts_to_bounds,
    hash_ngrams,
    group_indices,
    concat_ranges,
    extract_words,
)
from starloom.operators.joins import lookup
from starloom.sources.rows import union_all

# Periodic text keeps the same anchor indefinitely, so cap the number of windows per passage.
_WINDOWS_PER_PASSAGE = 32


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated passage search.

    `window` is the minimum repeat length in words. The other settings do not affect the result.
    """

    window: int = 20
    anchor_words: int = 8
    passages_per_lane: int = 256
    bytes_per_shard: int = 3 << 20

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window or self.passages_per_lane < 2:
            raise ValueError(
                "an anchor must fit in a window, and a lane must hold two passages"
            )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated passages from each row.

    Returns `doc_id`, `n_words`, `n_removed`, the `removed` spans and `kept_text`.

    A word is removed if it lies in a window that also occurs earlier, in the same document or a
    previous one. Windows are matched against the original input, before any removal. Spans are
    zero-based, end-exclusive word offsets; the remaining words are joined by single spaces.

    Null texts are treated as empty, and nothing is removed from texts shorter than a window. Texts
    are never truncated. Duplicate rows count as one document and each get its result; documents
    with a null id sort last, and texts that share an id are ordered by hash. Other columns are
    ignored, and empty input returns no rows.
    """
    return (
        lookup(select_keyed_texts(docs), _find_repeated_spans(docs, config), DOC_KEY)
        .select(
            "doc_id",
            extract_words("text").alias("words"),
            expr("nvl(spans, array()) AS removed"),
        )
        .selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
            "removed",
            """array_join(flatten(zip_with(
                   array_prepend(removed.end, 0),
                   array_append(removed.start, size(words)),
                   (start, end) -> slice(words, start + 1, end - start)
               )), ' ') AS kept_text""",
        )
    )


def _find_repeated_spans(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the merged `spans` for each document that contains repeated text."""
    with Workspace(docs.sparkSession) as workspace:
        with Workspace(docs.sparkSession) as staging:
            candidates = staging.save(
                _find_shared_anchors(staging.save(_compute_anchors(docs, config)))
            )
            passages = workspace.save(
                _extract_passages(with_text(candidates, docs), config)
            )
        span_dfs = []
        while True:
            results, metrics = workspace.save_measured(
                _search_passages(passages, config), windows=count("text")
            )
            span_dfs.append(results.filter("text IS NULL"))
            if not metrics["windows"]:
                return persist_result(
                    union_all(span_dfs)
                    .groupBy(DOC_KEY)
                    .agg(_merge_spans().alias("spans"))
                )
            passages = results.filter("text IS NOT NULL").withColumn(
                "anchor", xxhash64("text")
            )


def _compute_anchors(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Compute the `anchor`, start offset and window count of each document's passages."""

    def compute_batch_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        hashes = hash_ngrams(words.hashes(), config.anchor_words)
        positions, counts = words.window_starts(config.window)
        ngrams_per_window = config.window - config.anchor_words + 1
        anchors = _sliding_minimum(hashes, ngrams_per_window)[positions]
        starts = positions - np.repeat(words.bounds[:-1], counts)
        runs = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
        run_lengths = np.diff(runs, append=len(anchors))
        is_first = (
            concat_ranges(np.zeros_like(runs), run_lengths) % _WINDOWS_PER_PASSAGE == 0
        )

        # A run that contains its anchor twice may repeat internally. Split it into two passages so
        # that the anchor counts as shared.
        sizes = run_lengths + ngrams_per_window - 1
        is_anchor = hashes[concat_ranges(positions[runs], sizes)] == np.repeat(
            anchors[runs], sizes
        )
        anchor_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_anchor), counts_to_bounds(sizes))
        )
        is_first[(runs + run_lengths // 2)[anchor_counts > 1]] = True

        first_idx = np.flatnonzero(is_first)
        bounds = np.searchsorted(first_idx, counts_to_bounds(counts))
        passages = (
            anchors[first_idx],
            starts[first_idx],
            np.diff(first_idx, append=len(anchors)),
        )
        return [
            *batch.select(DOC_KEY).columns,
            *(as_lists(column, bounds) for column in passages),
        ]

    return map_batches(
        select_keyed_texts(docs),
        compute_batch_anchors,
        "doc_order long, text_hash long, anchor array<long>, start array<int>, windows array<int>",
    )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Collect each document's `passages` whose corpus-wide anchor count (`rivals`) exceeds one."""
    by_anchor = anchors.select(explode("anchor").alias("anchor")).groupBy("anchor")
    shared_anchors = by_anchor.agg(count("*").alias("rivals")).filter("rivals > 1")
    passages = anchors.select(
        *DOC_KEY, inline(arrays_zip("anchor", "start", "windows"))
    )
    return (
        lookup(passages, shared_anchors, "anchor", "inner")
        .groupBy(DOC_KEY)
        .agg(
            collect_set(struct("start", "windows", "anchor", "rivals")).alias(
                "passages"
            )
        )
    )


def _extract_passages(candidates: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    return candidates.withColumn("words", extract_words("text")).selectExpr(
        *DOC_KEY,
        f"""inline_outer(transform(sort_array(passages), p -> struct(
                p.anchor AS anchor, p.rivals AS rivals, p.start AS start,
                array_join(slice(words, p.start + 1, p.windows + {config.window - 1}), ' ') AS text
            )))""",
    )


def _search_passages(passages: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return repeated spans (null `text`) and windows that need another pass (non-null `text`)."""
    n_lanes = ceil(col("rivals") / config.passages_per_lane)
    lane = xxhash64("anchor", pmod(xxhash64(*DOC_KEY, "start"), n_lanes))
    salted = passages.select(
        *DOC_KEY, "start", "text", n_lanes.alias("lanes"), lane.alias("lane")
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches, config.bytes_per_shard):
            yield from _search_shard(shard, config.window)

    return map_partition_batches(
        salted.repartition("lane").sortWithinPartitions("lane"),
        search_shards,
        "doc_order long, text_hash long, start int, end int, rivals long, text string",
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup lane-sorted passages into shards of about `target_bytes`, never splitting a lane."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while True:
            lanes = pending["lane"].to_numpy()
            is_full = (
                np.cumsum(pc.binary_length(pending["text"]).to_numpy()) >= target_bytes
            )
            split_points = np.flatnonzero(is_full[:-1] & (lanes[:-1] != lanes[1:])) + 1
            if not len(split_points):
                break
            yield pending.slice(0, split_points[0])
            pending = pending.slice(split_points[0])
    if pending is not None:
        yield pending


def _search_shard(shard: pa.RecordBatch, window_size: int) -> Iterator[Columns]:
    shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    encoded = shard["text"].dictionary_encode()
    words = Words.split(encoded.dictionary)
    passage_ids = encoded.indices.to_numpy()
    is_duplicate = np.diff(np.maximum.accumulate(passage_ids), prepend=-1) == 0

    # All later duplicates of a passage have the same matches, so query once and reuse the result.
    queries, row_to_query = np.unique(
        2 * passage_ids + is_duplicate, return_inverse=True
    )
    matched = _match_windows(words, queries // 2, queries % 2, window_size)
    n_windows = words.lengths - window_size + 1
    counts = n_windows[passage_ids]
    matched = matched[
        concat_ranges(counts_to_bounds(n_windows[queries // 2])[row_to_query], counts)
    ]
    row = group_indices(counts)
    offset = concat_ranges(np.zeros_like(counts), counts)
    start = shard["start"].to_numpy()[row] + offset
    n_lanes = shard["lanes"].to_numpy()[row]

    def build_columns(first: np.ndarray, last: np.ndarray, texts: pa.Array) -> Columns:
        keys = shard.select(DOC_KEY).take(row[first]).columns
        return [*keys, start[first], start[last] + window_size, n_lanes[first], texts]

    extends_span = matched & np.roll(matched, 1) & (offset > 0)
    is_span_start = matched & ~extends_span
    is_span_end = matched & ~np.roll(extends_span, -1)
    yield build_columns(
        is_span_start, is_span_end, pa.nulls(is_span_start.sum(), pa.string())
    )

    unresolved = ~matched & (n_lanes > 1)
    sizes = np.full(unresolved.sum(), window_size)
    codes = words.codes[
        concat_ranges(
            words.bounds[passage_ids[row[unresolved]]] + offset[unresolved], sizes
        )
    ]
    texts = pc.binary_join(
        as_lists(words.vocabulary.take(codes), counts_to_bounds(sizes)), " "
    )
    yield build_columns(unresolved, unresolved, texts)


def _match_windows(
    words: Words, passage_ids: np.ndarray, is_duplicate: np.ndarray, window_size: int
) -> np.ndarray:
    """Index all passages and return a mask of the repeated windows of those in `passage_ids`.

    Passages must be in corpus order. A match must precede the passage's own position in the index;
    a duplicate passage may also match at that position.
    """
    text = np.insert(words.codes + 1, words.bounds[1:], SEPARATOR)
    index = FMIndex(text)
    counts = words.lengths[passage_ids] - window_size + 1
    ends = concat_ranges(words.bounds[passage_ids] + passage_ids + window_size, counts)
    limits = ends - 1 + np.repeat(is_duplicate, counts)

    # Query the end of each passage first: windows covered by that match need no further lookup.
    last = counts_to_bounds(counts)[1:] - 1
    match_starts = ends[last] - index.matching_statistics(
        text, ends[last], limits[last], window_size
    )
    matched = ends - window_size >= np.repeat(match_starts, counts)
    pending = ~matched
    pending[last] = False
    matched[pending] = (
        index.matching_statistics(text, ends[pending], limits[pending], window_size) > 0
    )
    return matched


def _merge_spans() -> Column:
    """Return an aggregate that merges overlapping or adjacent spans. Assumes none are nested."""
    return expr(
        """transform(array(sort_array(collect_list(struct(start, end)))), spans -> zip_with(
               filter(spans.start, (at, i) -> i = 0 OR at > spans[i - 1].end),
               filter(spans.end, (at, i) -> i = size(spans) - 1 OR at < spans[i + 1].start),
               (opens, closes) -> struct(opens AS start, closes AS end)
           ))[0]"""
    )
