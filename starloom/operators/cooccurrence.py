"""Exact co-occurrence counts for item pairs that meet a minimum support.

Three lossless optimizations keep large baskets from causing quadratic work or data skew:

* Apriori pruning: infrequent items are removed first (Agrawal and Srikant, VLDB 1994).
* Prefix filtering: a pair with support s must co-occur outside either item's s - 1 largest baskets,
  so those are only used to verify candidate pairs found elsewhere (Chaudhuri et al., ICDE 2006).
* Tiling: the rest of a large basket is split into bounded-size tiles distributed across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from starloom.operators.joins import found_in, lookup, anti_join
from starloom.sources.scratch import ScratchSpace

PAIR_COLUMNS = ("item_a", "item_b")


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    scratch: ScratchSpace,
    size_threshold: int = 512,
) -> DataFrame:
    """Return frequent pairs `item_a < item_b` with their `together` count and each item's support.

    Args:
        basket_items: distinct rows of `basket` and `item`.
        size_threshold: the basket size above which prefix filtering and tiling apply. It does not
            affect the result.
    """
    support_df = scratch.save(
        basket_items.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_support)
    )
    frequent_df = lookup(basket_items, support_df.select("item"), "item", "left_semi")
    sizes_df = (
        frequent_df.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    items_df, metrics = scratch.save_measured(
        lookup(frequent_df, sizes_df, "basket", "inner"), largest=F.max("size")
    )
    if (metrics["largest"] or 0) > size_threshold:
        counts_df = _count_pairs_with_large_baskets(
            items_df, min_support, size_threshold, scratch
        )
    else:
        counts_df = _count_pairs_by_tile(items_df, size_threshold)

    pairs_df = counts_df.filter(col("together") >= min_support)
    for side in ("a", "b"):
        side_support_df = support_df.withColumnRenamed("support", f"support_{side}")
        pairs_df = lookup(pairs_df, side_support_df, {f"item_{side}": "item"})
    return pairs_df


def _count_pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurrences by hashing a basket's items into buckets, one tile per bucket pair."""
    num_buckets = ceil(col("size") / tile_size)
    item_bucket = pmod(xxhash64("item"), num_buckets)
    all_buckets = explode(sequence(lit(0).cast("bigint"), num_buckets - 1))

    def replicate_to_tiles(item_col: str, axis: str, other_axis: str) -> DataFrame:
        cols = (
            col("item").alias(item_col),
            item_bucket.alias(axis),
            all_buckets.alias(other_axis),
        )
        return basket_items.select("basket", *cols)

    left_df = replicate_to_tiles("item_a", "row", "column")
    right_df = replicate_to_tiles("item_b", "column", "row")
    return (
        left_df.join(right_df.hint("merge"), ["basket", "row", "column"])
        .filter("item_a < item_b")
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("together"))
    )


def _count_pairs_with_large_baskets(
    basket_items: DataFrame,
    min_support: int,
    size_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count pairs with prefix filtering. Counts are exact for pairs that reach `min_support`."""
    large_baskets_df = basket_items.filter(col("size") > size_threshold)
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked_df = large_baskets_df.withColumn("rank", row_number().over(size_window))
    deferred_df = ranked_df.filter(col("rank") < min_support)
    counts_df = _count_pairs_by_tile(
        anti_join(basket_items, deferred_df, ["basket", "item"]), size_threshold
    )

    # collect_list is bounded: each item has fewer than `min_support` deferred baskets.
    basket_lists_df = deferred_df.groupBy("item").agg(
        collect_list("basket").alias("aside")
    )
    for side in ("a", "b"):
        counts_df = lookup(
            counts_df,
            basket_lists_df.withColumnRenamed("aside", side),
            {f"item_{side}": "item"},
        )
    unchecked_baskets = array_union(coalesce("a", array()), coalesce("b", array()))
    candidates_df = scratch.save(
        counts_df.select(
            *PAIR_COLUMNS, "together", unchecked_baskets.alias("unchecked")
        ).filter(col("together") + size("unchecked") >= min_support)
    )

    verified_df = candidates_df.select(
        *PAIR_COLUMNS, explode("unchecked").alias("basket")
    )
    for item_col in PAIR_COLUMNS:
        verified_df = found_in(
            verified_df, large_baskets_df, {"basket": "basket", item_col: "item"}
        )
    return (
        candidates_df.select(*PAIR_COLUMNS, "together")
        .unionByName(verified_df.select(*PAIR_COLUMNS, lit(1).alias("together")))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )
