"""Helpers for creating DataFrames, unioning them and conforming them to table schemas."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, xxhash64

from starloom.model.table import ComputedDefault, Field, Table


def conform_to_schema(
    df: DataFrame,
    table: Table,
    run_timestamp: datetime | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Select and cast columns by name in schema order, followed by the extra columns in `also`.

    Missing columns get their default or null, and a missing month partition is derived from the
    row's date. Existing nulls are preserved. `run_timestamp` fills columns that default to the time
    of the run.
    """
    input_columns = set(df.columns)

    def to_sql(field: Field) -> str:
        if field.name in input_columns:
            return field.name
        if field.name == table.partition and table.dated_by:
            return f"year({table.dated_by}) * 100 + month({table.dated_by})"
        if field.default is ComputedDefault.RUN_CLOCK:
            return f"'{run_timestamp or datetime.now()}'"
        return field.default_sql

    casts = (
        f"CAST({to_sql(field)} AS {field.type}) AS {field.name}"
        for field in table.fields
    )
    return df.selectExpr(*casts, *also)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def create_literal_df(
    spark: SparkSession, table: Table, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows, with values in the table's column order."""
    if not rows:
        return create_empty_df(spark, table)

    def to_struct(row: Sequence) -> Column:
        field_values = zip(table.fields, row, strict=True)
        return struct(
            [lit(value).cast(f.type).alias(f.name) for f, value in field_values]
        )

    return spark.range(0, 1, 1, 1).select(
        inline(array([to_struct(row) for row in rows]))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results that share a schema, adding `table_name` as the first column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add `file_position`, a hash of the source file path and row index, or 0 for non-file sources.

    It distinguishes identical rows, so a large group of duplicates can be spread across tasks.
    Unlike a random salt, it is deterministic across task retries.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            "file_position", xxhash64(metadata.file_path, metadata.row_index)
        )
    except AnalysisException:
        return df.withColumn("file_position", lit(0).cast("bigint"))
