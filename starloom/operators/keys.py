"""Gapless surrogate keys, assigned in parallel."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from starloom.sources.scratch import ScratchSpace

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_PARTITION_ID_EXPR = f"int(shiftright(_place, {_ROW_BITS}))"
_ROW_IN_PARTITION_EXPR = f"(_place & {(1 << _ROW_BITS) - 1})"


@dataclass(frozen=True)
class KeyedRows:
    """Materialized rows with surrogate keys, numbered and skipped row counts, and other metrics."""

    rows: DataFrame
    numbered: int
    skipped: int
    measured: dict


def assign_keys(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    scratch: ScratchSpace,
    after: int = 0,
    where: Column | None = None,
    measure: Mapping[str, Column] | None = None,
) -> KeyedRows:
    """Assign surrogate keys `after + 1`, `after + 2`, ... in ascending order of `order_by`.

    Rows are range-partitioned, sorted and numbered within each partition. Adding the row counts of
    preceding partitions gives the global position, regardless of partition boundaries. The sorted
    rows are materialized first, so keys are stable across repeated reads and executor loss.

    Args:
        where: which rows get a new key. Other rows keep their existing key, or get null.
        measure: aggregates over all rows to compute in the same pass.
    """
    needs_key = lit(True) if where is None else where.eqNullSafe(True)
    # Skipped rows sort first. Using the flag as the first sort key would defeat Spark's prefix sort.
    sort_cols = ["_leading", "_wanted", *order_by]
    sorted_df, metrics = scratch.save_measured(
        rows.withColumn("_wanted", needs_key)
        .withColumn("_leading", expr(f"if(_wanted, {order_by[0]}, NULL)"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr("* EXCEPT (_leading)", "monotonically_increasing_id() AS _place"),
        numbered=expr("count_if(_wanted)"),
        skipped=expr("count_if(NOT _wanted)"),
        last_range=expr(f"coalesce(max({_PARTITION_ID_EXPR}), 0)"),
        **(measure or {}),
    )
    base_offset = after + 1 - metrics["skipped"]
    offsets = accumulate(
        _count_partition_rows(sorted_df, metrics["last_range"]), initial=base_offset
    )
    new_key_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_EXPR}] + {_ROW_IN_PARTITION_EXPR}"
    old_key_expr = key if key in rows.columns else "NULL"
    keyed_df = sorted_df.withColumn(
        key, expr(f"if(_wanted, {new_key_expr}, {old_key_expr})")
    )
    counts = metrics["numbered"], metrics["skipped"]
    return KeyedRows(keyed_df.drop("_wanted", "_place"), *counts, metrics)


def _count_partition_rows(df: DataFrame, num_partitions: int) -> list[int]:
    """Return the row counts of the first `num_partitions` partitions.

    Collects at most one count per shuffle partition to the driver.
    """
    if not num_partitions:
        return []
    row_counts = dict(df.groupBy(expr(_PARTITION_ID_EXPR)).count().collect())
    return [row_counts.get(partition_id, 0) for partition_id in range(num_partitions)]
