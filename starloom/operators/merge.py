"""Update and upsert transformations that return the resulting table contents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starloom.operators.joins import JoinKeys, lookup

Aggregates = Mapping[str, Callable[[str], Column]]


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    delete_when: Column | None = None,
) -> DataFrame:
    """Upsert `changes` into `target`, using null-safe key matching.

    `changes` must have one row per key. A change matching `delete_when` only deletes the target row.
    """
    unchanged_df = lookup(
        target, changes, key_cols, "left_anti", nulls_match=True, hot_keys=False
    )
    upserts_df = changes if delete_when is None else changes.filter(~delete_when)
    return unchanged_df.unionByName(upserts_df.selectExpr(*target.columns))


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: JoinKeys,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Return `target` with `assignments` applied to the rows that match `source`.

    `source` must have one row per key. Assignments may reference columns from both sides.
    """
    joined_df = lookup(target, source.withColumn("_matched", lit(True)), on)
    update_exprs = {
        column: when(col("_matched"), value).otherwise(col(column))
        for column, value in assignments.items()
    }
    return joined_df.withColumns(update_exprs).select(target.columns)


def merge_increments(
    target: DataFrame,
    increments: DataFrame,
    key_cols: Sequence[str],
    agg_funcs: Aggregates | None = None,
) -> DataFrame:
    """Merge increments into the existing totals for each key. Null keys match."""
    return roll_up(target.unionByName(increments), key_cols, agg_funcs)


def roll_up(
    totals: DataFrame, key_cols: Sequence[str], agg_funcs: Aggregates | None = None
) -> DataFrame:
    """Aggregate partial totals by key, preserving column names and types.

    Non-key columns are summed unless `agg_funcs` specifies a different aggregate for them.
    """
    agg_funcs = agg_funcs or {}
    agg_exprs = [
        agg_funcs.get(field.name, F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in totals.schema
        if field.name not in key_cols
    ]
    return totals.groupBy(*key_cols).agg(*agg_exprs)
