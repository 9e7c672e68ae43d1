"""Checks for uniqueness, foreign key and length constraint violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, length, lit, rtrim

from starloom.errors import ConstraintError
from starloom.operators.joins import lookup
from starloom.sources.rows import union_all
from starloom.sources.scratch import ScratchSpace

MAX_ERROR_EXAMPLES = 3


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_missing_parents(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `column_name`, `missing_id` and `row_count` of each orphaned foreign key value.

    `parents` maps each foreign key column to a DataFrame whose first column holds the valid IDs.
    All columns are checked in one scan and one aggregation, where partial aggregation reduces a
    skewed ID to one row per task. Null foreign keys are ignored.
    """
    foreign_keys = df.unpivot([], list(parents), "column_name", "missing_id")
    parent_keys = [
        parent.select(
            lit(column).alias("column_name"), col(parent.columns[0]).alias("missing_id")
        )
        for column, parent in parents.items()
    ]
    return (
        foreign_keys.withColumn("exists", lit(False))
        .unionByName(union_all(parent_keys).withColumn("exists", lit(True)))
        .filter(isnotnull("missing_id"))
        .groupBy("column_name", "missing_id")
        .agg(count("*").alias("row_count"), F.max("exists").alias("exists"))
        .filter(~col("exists"))
        .drop("exists")
    )


def flag_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add an `is_orphan` flag marking rows with any foreign key missing from its parent table.

    `find_missing_parents` runs first, so only columns that contain orphaned keys need a join.
    """
    missing_df, metrics = ScratchSpace(df.sparkSession).save_measured(
        find_missing_parents(df, parents), columns=collect_set("column_name")
    )
    flagged_df = df.withColumn("is_orphan", lit(False))
    for column in sorted(metrics["columns"]):
        missing_ids = missing_df.filter(col("column_name") == column)
        flagged_df = (
            lookup(
                flagged_df,
                missing_ids.selectExpr(f"missing_id AS {column}", "true AS _missing"),
                column,
            )
            .withColumn("is_orphan", col("is_orphan") | isnotnull("_missing"))
            .drop("_missing")
        )
    return flagged_df


def stored_length(value: Column) -> Column:
    """Return a string's length for max-length checks: code points, excluding trailing spaces."""
    return length(rtrim(value))


def require_none(violations: DataFrame, problem: str) -> None:
    """Raise ConstraintError, with a few examples, if there are any violations."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{problem}, such as {[row.asDict() for row in examples]}"
        )
