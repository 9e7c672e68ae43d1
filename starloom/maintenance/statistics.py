"""Exact and approximate column statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructField, TimestampNTZType

from starloom.functions.dates import format_timestamp
from starloom.model.table import Field, Table, text
from starloom.operators.joins import lookup
from starloom.operators.sketches import distinct_sketch, merge_salt
from starloom.sources.warehouse import Warehouse

_COUNT_FIELDS = (
    text("column_name"),
    Field("row_count", "bigint"),
    Field("null_count", "bigint"),
)

ESTIMATED_STATISTICS = Table(
    "estimated_statistics",
    (text("table_name"), *_COUNT_FIELDS, Field("distinct_estimate", "bigint")),
)


def get_statistics_table(table: Table) -> Table:
    """Return the definition of the table that stores exact statistics for `table`."""
    exact_fields = (
        Field("distinct_count", "bigint"),
        text("min_value"),
        text("max_value"),
    )
    return Table(
        f"{table.name}_statistics",
        (*_COUNT_FIELDS, *exact_fields),
        key=("column_name",),
    )


def refresh_statistics(warehouse: Warehouse, table: Table) -> None:
    """Recompute and overwrite the statistics for all non-partition columns of a table."""
    with warehouse.transaction() as transaction:
        columns = [column for column in table.columns if column != table.partition]
        stats_df = compute_exact_statistics(transaction.read(table).select(columns))
        transaction.overwrite(get_statistics_table(table), stats_df)


def compute_exact_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, and its min and max as strings."""

    def build_min_max_exprs(field: StructField) -> list[Column]:
        is_timestamp = isinstance(field.dataType, TimestampNTZType)
        aggregates = {"min_value": F.min(field.name), "max_value": F.max(field.name)}
        return [
            (format_timestamp(value) if is_timestamp else value.cast("string")).alias(
                name
            )
            for name, value in aggregates.items()
        ]

    base_stats_df = df.agg(_aggregate_column_stats(df, build_min_max_exprs)).select(
        inline("columns")
    )
    stats_df = lookup(base_stats_df, _count_distinct_values(df), "column_name")
    return stats_df.fillna(0, subset="distinct_count")


def estimate_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and approximate distinct count in one pass."""
    stats_expr = _aggregate_column_stats(
        df, lambda field: [distinct_sketch(field.name).alias("sketch")]
    )
    partial_stats_df = df.groupBy(merge_salt()).agg(stats_expr).select("columns")
    # Union with empty sketches so that every column gets a result even if the table is empty.
    return (
        partial_stats_df.union(df.limit(0).agg(stats_expr))
        .select(inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def _aggregate_column_stats(
    df: DataFrame, build_extra_stats: Callable[[StructField], Sequence[Column]]
) -> Column:
    """Build an aggregate expression `columns`: an array with one statistics struct per column."""
    stats_structs = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            *build_extra_stats(field),
        )
        for field in df.schema
    ]
    return array(*stats_structs).alias("columns")


def _count_distinct_values(df: DataFrame) -> DataFrame:
    """Count distinct values per column, unpivoting first to keep the shuffled rows narrow.
    A separate `count_distinct` per column would shuffle rows as wide as the table."""
    string_values = array([col(column).cast("string") for column in df.columns])
    return (
        df.select(posexplode(string_values).alias("position", "value"))
        .filter(isnotnull("value"))
        .groupBy("position")
        .agg(count_distinct("value").alias("distinct_count"))
        .select(lit(df.columns)[col("position")].alias("column_name"), "distinct_count")
    )
