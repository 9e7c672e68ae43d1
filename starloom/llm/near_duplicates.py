"""Near-duplicate detection using an inverted-index join on MinHash signatures.

1. Index each distinct text by the (coordinate, value) pairs of its signature, called *tokens*.
2. Apply prefix filtering. Two texts that collide on at least `t` of `k` coordinates share one of
   their `k - t + 1` rarest tokens, so only those posting lists are merged. Longer lists are
   skipped, and their collisions are counted from the signatures.
3. Merge posting lists with the same most central text, the *hub*, into one neighbourhood.
   Comparing each member with the hub builds a duplicate cluster (`family`) in linear time.
4. Compare members outside the hub's cluster, the *fringe*, with the whole neighbourhood in
   bounded-size tiles (pairs of blocks). Each tile emits only edges that connect two clusters.
5. Before tiling, split oversized neighbourhoods by their members' rarest shingles. This loses no
   edges and separates large clusters, as well as texts that only share a template.

Candidate pairs with enough collisions are verified by exact Jaccard similarity on their shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    unhex,
)

from starloom.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    with_text,
    exclude_documents,
)
from starloom.llm.tasks import Columns, Workspace, persist_result, map_batches
from starloom.llm.words import (
    Words,
    as_lists,
    counts_to_bounds,
    hash_ngrams,
    concat_ranges,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import found_in, lookup

_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity thresholds and sizing options for near-duplicate detection.

    Attributes:
        percent: minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        miss_rate: maximum probability that a pair exactly at that threshold has too few collisions.
        block_texts, block_shingles: approximate size limits for one side of a tile.
        most_tiles: tile count above which a neighbourhood is split. Neither this nor the block
            limits affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_texts: int = 256
    block_shingles: int = 500_000
    most_tiles: int = 16

    @cached_property
    def least_collisions(self) -> int:
        """Minimum collision count for a candidate pair, computed as a binomial quantile."""
        k, p = self.coordinates, self.percent / 100
        cdf = accumulate(comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def similar(self, intersection_size, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts columns or arrays."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            size + other_size
        )

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        words = Words.split(pc.ascii_lower(texts))
        size = self.shingle_words
        # Zero-pad each text so that a short one yields a single shingle of all its words.
        starts = counts_to_bounds(words.lengths + size)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes()
        ngrams = hash_ngrams(padded, size)
        counts = np.maximum(words.lengths - size + 1, np.minimum(words.lengths, 1))
        return [
            _sorted_unique(ngrams[start : start + n])
            for start, n in zip(starts, counts)
        ]

    def signatures(self, sets: list[np.ndarray]) -> pa.ListArray:
        """Return each set's signature: the MinHash shingle of each coordinate plus its index."""
        indices = np.arange(self.coordinates)
        tokens = [
            self._least_shingles(shingles) + indices
            for shingles in sets
            if len(shingles)
        ]
        sizes = [self.coordinates if len(shingles) else 0 for shingles in sets]
        return as_lists(np.array(tokens, np.int64).ravel(), counts_to_bounds(sizes))

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                0, 2**32, (self.coordinates, 1), np.uint32
            )
            | 1
        )

    def _least_shingles(self, shingles: np.ndarray) -> np.ndarray:
        chunk_size = max(_SHINGLES_PER_STEP, 4 * self.coordinates)
        while len(shingles) > chunk_size:
            chunks = np.array_split(shingles, -(-len(shingles) // chunk_size))
            shingles = np.concatenate([self._least_shingles(chunk) for chunk in chunks])
        return shingles[
            (shingles.astype(np.uint32) * self._permutations).argmin(axis=1)
        ]


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    A group is a connected component of the similarity graph. `component_id` is its minimum id, and
    that document is marked `kept`. Shingling is ASCII case-insensitive. A text shorter than the
    shingle size has one shingle. A null, empty or blank text has none and forms its own group.
    Texts are never truncated. Duplicate rows each get their document's result. A document with a
    null id is kept only if it is first in a group whose ids are all null. Other columns are
    ignored, and empty input returns no rows.
    """
    is_kept = coalesce(col("doc_id") == col("component_id"), "is_first")
    return _build_duplicate_groups(docs, minhash).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one unchanged row for the first document of each `find_near_duplicate_groups` group."""
    return exclude_documents(
        docs,
        _build_duplicate_groups(docs, minhash).filter("NOT is_first").select(DOC_KEY),
        once=True,
    )


def _build_duplicate_groups(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.save(_compute_sketches(docs, minhash))
        texts = workspace.save(
            sketches.filter("n_shingles > 0")
            .groupBy("content")
            .agg(
                F.min(struct(*DOC_KEY, "doc_id")).alias("first"),
                first("signature").alias("signature"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        prefixes = workspace.save(_get_prefix_tokens(texts, minhash))
        candidates = (
            texts.select("node", "first.*").drop("doc_id").join(prefixes, "node")
        )
        sets = workspace.save(_build_shingle_sets(with_text(candidates, docs), minhash))
        return persist_result(
            _assign_component_ids(
                sketches, texts, _find_components(sets, minhash, workspace)
            )
        )


def _find_components(
    sets: DataFrame, minhash: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return a `component` label for each candidate `node`."""
    postings = sets.selectExpr(
        "node", "node AS family", "centrality", "explode(prefix) AS token"
    )
    members = workspace.save(_build_neighbourhoods(postings))
    edges = workspace.save(_find_hub_edges(members, sets, minhash))
    nodes = workspace.save(
        _assign_clusters(sets.select("node", "centrality", "size"), edges, workspace)
    )

    is_oversized = (
        expr("fringe_blocks * (fringe_blocks + core_blocks)") > minhash.most_tiles
    )
    unresolved, metrics = workspace.save_measured(
        _find_unresolved_members(members, nodes, minhash),
        crowded=count_if(is_oversized),
    )
    if metrics["crowded"]:
        oversized_members = found_in(sets, unresolved.filter(is_oversized), "node")
        splits = workspace.save(
            _build_neighbourhoods(
                _build_shingle_postings(oversized_members, nodes, minhash, workspace)
            )
        )
        # Use negative hub ids, since a split may share its hub with an unsplit neighbourhood.
        splits = _find_unresolved_members(splits, nodes, minhash).withColumn(
            "hub", -1 - col("hub")
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(splits)

    merged = _merge_clusters(nodes, _merge_fringe(unresolved, sets, minhash), workspace)
    return merged.selectExpr("node", "family AS component")


def _assign_clusters(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add a `family` cluster label shared by nodes connected through hub edges.

    Each node is first assigned to its most central hub, which resolves any star graph in one step.
    """
    best_hubs = edges.groupBy("node").agg(
        F.max(struct("hub_centrality", "hub"))["hub"].alias("best")
    )
    assigned = workspace.save(
        nodes.join(best_hubs, "node", "left").selectExpr(
            *nodes.columns, "nvl(best, node) AS family"
        )
    )
    source_edges = lookup(edges, assigned.selectExpr("node", "family AS a"), "node")
    cluster_edges = lookup(
        source_edges, assigned.selectExpr("node AS hub", "family AS b"), "hub"
    )
    return _merge_clusters(assigned, cluster_edges, workspace)


def _merge_clusters(
    nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign a single label to clusters connected by edges `(a, b)`."""
    labelled = lookup(nodes, connected_components(edges, workspace), {"family": "node"})
    return labelled.withColumn("family", coalesce("component", "family")).drop(
        "component"
    )


def _compute_sketches(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"])
        sizes = [len(shingle_set) for shingle_set in sets]
        return [*batch.drop_columns("text").columns, sizes, minhash.signatures(sets)]

    return map_batches(
        select_keyed_texts(docs).withColumn("content", unhex(md5("text"))),
        sketch_batch,
        "doc_id long, doc_order long, text_hash long, content binary, "
        "n_shingles long, signature array<long>",
    )


def _find_shared_tokens(rows: DataFrame, column: str) -> DataFrame:
    """Return each node's `tokens` from an array column that occur in other nodes, rarest first.

    A node's `centrality` is the total length of those tokens' posting lists.
    """
    postings = rows.select("node", explode(column).alias("token"))
    token_counts = (
        postings.groupBy("token").agg(count("*").alias("length")).filter("length > 1")
    )
    return (
        lookup(postings, token_counts, "token", "inner")
        .groupBy("node")
        .agg(
            F.sum("length").alias("centrality"),
            sort_array(collect_list(struct("length", "token")))["token"].alias(
                "tokens"
            ),
        )
    )


def _get_prefix_tokens(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the shared prefix tokens of each text that can reach the collision threshold."""
    slack = F.size("tokens") - minhash.least_collisions
    eligible = _find_shared_tokens(texts, "signature").filter(slack >= 0)
    return eligible.select(
        "node", "centrality", F.slice("tokens", 1, slack + 1).alias("prefix")
    )


def _build_shingle_sets(candidates: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"])
        sizes = [len(shingle_set) for shingle_set in sets]
        shingles = as_lists(np.concatenate(sets), counts_to_bounds(sizes))
        return [
            *batch.drop_columns("text").columns,
            sizes,
            minhash.signatures(sets),
            shingles,
        ]

    return map_batches(
        candidates.select("node", "centrality", "prefix", "text"),
        shingle_batch,
        "node long, centrality long, prefix array<long>, "
        "size long, signature array<long>, shingles array<long>",
    )


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return `(hub, node)` pairs. Nodes of different clusters with a common token share a hub."""
    hubs = postings.groupBy("token").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub"),
        (F.min("family") < F.max("family")).alias("is_mixed"),
    )
    hub_postings = lookup(postings, hubs.filter("is_mixed"), "token", "inner")
    return hub_postings.select("hub", "node").distinct()


def _find_hub_edges(
    members: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the members that are near duplicates of their hub, with the hub's centrality."""
    compare_cols = ("centrality", "size", "signature", "shingles")
    hubs = sets.selectExpr(
        "node AS hub", *(f"{name} AS hub_{name}" for name in compare_cols)
    )
    candidates = lookup(
        members.filter("hub <> node"),
        sets.select("node", *compare_cols),
        "node",
        "inner",
    )
    collisions = F.size(array_intersect("signature", "hub_signature"))
    intersection_size = F.size(array_intersect("shingles", "hub_shingles")).cast("long")
    is_similar = minhash.similar(intersection_size, col("size"), col("hub_size"))
    is_match = (collisions >= minhash.least_collisions) & is_similar
    return lookup(candidates, hubs, "hub", "inner", is_match).select(
        "hub", "hub_centrality", "node"
    )


def _find_unresolved_members(
    members: DataFrame, nodes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return members of neighbourhoods that have a fringe, with fringe and core block counts."""
    hubs = nodes.selectExpr("node AS hub", "family AS hub_family")
    weight = greatest(
        lit(1 / minhash.block_texts), col("size") / minhash.block_shingles
    )
    weighted = lookup(lookup(members, nodes, "node"), hubs, "hub").withColumns(
        {"in_core": col("family") == col("hub_family"), "weight": weight}
    )
    block_counts = weighted.groupBy("hub").agg(
        expr("ceil(sum(if(in_core, 0, weight))) AS fringe_blocks"),
        expr("ceil(sum(if(in_core, weight, 0))) AS core_blocks"),
    )
    memberships = weighted.select("hub", "node", "family", "in_core")
    return lookup(memberships, block_counts.filter("fringe_blocks > 0"), "hub", "inner")


def _build_shingle_postings(
    oversized_members: DataFrame,
    nodes: DataFrame,
    minhash: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Index texts by each shingle that could be the rarest one shared by a matching pair.

    Positional filter: a pair's overlap cannot exceed the number of shingles either text has
    remaining (`left`) from that shingle onward.
    """
    shared_shingles = (
        _find_shared_tokens(oversized_members, "shingles")
        .drop("centrality")
        .join(nodes, "node")
    )
    remaining, size = col("left"), col("size")
    postings = workspace.save(
        shared_shingles.select("*", posexplode("tokens").alias("place", "token"))
        .selectExpr(*nodes.columns, "token", "bigint(size(tokens) - place) AS left")
        .filter(minhash.similar(remaining, size, remaining))
    )
    min_sizes = postings.groupBy("token").agg(F.min("size").alias("least_size"))
    with_min_size = lookup(postings, min_sizes, "token", "inner")
    return with_min_size.filter(minhash.similar(remaining, size, col("least_size")))


def _merge_fringe(
    members: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Find edges `(a, b)` between clusters by comparing each fringe block with every block."""
    tile_assignments = members.selectExpr(
        "hub",
        "node",
        "family",
        "if(in_core, fringe_blocks + pmod(xxhash64(node), core_blocks),"
        " pmod(xxhash64(node), fringe_blocks)) AS block",
        "explode(sequence(0, fringe_blocks + if(in_core, 0, core_blocks) - 1)) AS partner",
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _merge_tile(tile, minhash)

    return (
        lookup(tile_assignments, sets, "node", "inner")
        .selectExpr(
            "*",
            "least(block, partner) AS probing",
            "greatest(block, partner) AS probed",
        )
        .groupBy("hub", "probing", "probed")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _merge_tile(tile: pa.Table, minhash: MinHashConfig) -> pa.Table:
    """Probe one block's prefix index with the texts of another, and return a spanning forest."""
    cluster_ids = tile["family"].to_numpy().copy()
    block_ids = tile["block"].to_numpy()
    signatures = (
        pc.list_flatten(tile["signature"]).to_numpy().reshape(len(block_ids), -1)
    )
    sizes = tile["size"].to_numpy()
    starts = counts_to_bounds(sizes)
    _, shingles = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )

    tokens = pc.list_flatten(tile["prefix"]).to_numpy()
    token_rows = pc.list_parent_indices(tile["prefix"].combine_chunks()).to_numpy()
    postings = np.flatnonzero(block_ids[token_rows] == tile["probed"][0].as_py())
    postings = postings[np.argsort(tokens[postings])]
    index_tokens = tokens[postings]
    index_rows = token_rows[postings]

    edges = []
    for probe in np.flatnonzero(block_ids == tile["probing"][0].as_py()):
        prefix = tokens[token_rows == probe]
        low = np.searchsorted(index_tokens, prefix)
        high = np.searchsorted(index_tokens, prefix, "right")
        candidates = np.unique(index_rows[concat_ranges(low, high - low)])
        candidates = candidates[cluster_ids[candidates] != cluster_ids[probe]]
        collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
        candidates = candidates[collisions >= minhash.least_collisions]
        if not len(candidates):
            continue
        in_probe = np.zeros(len(shingles), bool)
        in_probe[shingles[starts[probe] : starts[probe + 1]]] = True
        is_shared = in_probe[
            shingles[concat_ranges(starts[candidates], sizes[candidates])]
        ]
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_bounds(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_clusters = np.unique(
            cluster_ids[
                candidates[
                    minhash.similar(intersection_sizes, sizes[probe], sizes[candidates])
                ]
            ]
        )
        edges += [(cluster_ids[probe], cluster_id) for cluster_id in matched_clusters]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _assign_component_ids(
    sketches: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each row with the id of its group's first document, and flag that document."""
    text_components = texts.join(components, "node", "left").selectExpr(
        "content", "first", "coalesce(component, node) AS component"
    )
    representatives = text_components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    by_content = lookup(text_components, representatives, "component").select(
        "content", "leader"
    )
    return lookup(sketches, by_content, "content").selectExpr(
        "doc_id",
        *DOC_KEY,
        "n_shingles",
        "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
        "nvl(leader.doc_order = doc_order AND leader.text_hash = text_hash, true) AS is_first",
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
