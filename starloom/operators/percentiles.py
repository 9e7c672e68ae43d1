"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, pmod

from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    bucket_widths: Sequence[int],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each group.

    For each `percent` (1 to 100), returns the value at rank ceiling(percent / 100 * n) of n. Values
    must be integers and nulls are ignored. Starting from a coarse histogram, only the bucket that
    contains the target rank is refined, until the bucket width is 1. Only bucket counts are
    shuffled, so a large group costs no more than a small one.

    Args:
        bucket_widths: decreasing bucket widths, all greater than 1. They do not affect the result.
    """

    def bucketize(width: int) -> Column:
        return col(value_col) - pmod(value_col, lit(width))

    values_df = df.filter(isnotnull(value_col)).select(*group_cols, value_col)
    histogram_df = (
        values_df.groupBy(*group_cols, bucketize(bucket_widths[0]).alias("cell"))
        .count()
        .withColumn("n", F.sum("count").over(Window.partitionBy(*group_cols)))
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("position", expr("(n * percent + 99) div 100"))
    )
    for coarse_width, fine_width in pairwise([*bucket_widths, 1]):
        target_buckets_df = scratch.save(
            _find_bucket_at_position(histogram_df, group_cols)
        )
        candidates_df = lookup(
            values_df.withColumn("cell", bucketize(coarse_width)),
            target_buckets_df,
            [*group_cols, "cell"],
            "inner",
            nulls_match=True,
        )
        histogram_df = candidates_df.groupBy(
            *group_cols, "percent", "position", bucketize(fine_width).alias("cell")
        ).count()
    return _find_bucket_at_position(histogram_df, group_cols).select(
        *group_cols, "percent", col("cell").alias(value_col)
    )


def _find_bucket_at_position(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the bucket containing each target rank, and the rank within that bucket."""
    bucket_window = Window.partitionBy(*group_cols, "percent").orderBy("cell")
    preceding_count = F.sum("count").over(bucket_window) - col("count")
    return (
        histogram.withColumn("position", col("position") - preceding_count)
        .filter(col("position").between(1, col("count")))
        .select(*group_cols, "percent", "position", "cell")
    )
