"""Shared helpers for sketch-based approximate aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hll_sketch_agg, isnotnull, when, xxhash64

# 2**14 registers give distinct counts a standard error of 0.8%, in at most 16 kB.
HLL_PRECISION = 14

TASKS_PER_LANE = 1024


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)


def merge_salt() -> Column:
    """Return a salt column for a two-stage merge: first within each salt value, then across them.

    Each scan task emits one sketch per group, too many for a single task to merge at once.
    """
    return expr(f"spark_partition_id() div {TASKS_PER_LANE}").alias("lane")
