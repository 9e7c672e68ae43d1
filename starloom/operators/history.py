"""Build slowly changing dimension (SCD) Type 2 history from source rows.

Windows are partitioned by entity. An entity has at most one row per extract date, so partition size
is bounded by the number of days, regardless of table size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from starloom.functions.dates import END_OF_TIME
from starloom.model.table import Dimension, EmployeeLink
from starloom.operators.joins import lookup
from starloom.sources.rows import conform_to_schema


def get_latest_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the row with the latest `extract_date` for each key.

    Using an aggregate allows partial aggregation before the shuffle, and reduces to a plain
    `distinct` when a query uses only the key columns.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    agg_exprs = [
        expr(f"max_by({column}, extract_date) AS {column}") for column in value_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)


def compute_scd2_changes(
    current: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compute the versions that loading `incoming` inserts, updates or expires, in one shuffle.

    A change in tracked values expires the previous version on the day before and starts a new one.
    If the previous version started on the same load date, it is updated in place and keeps its
    surrogate key and version number, so no version expires before it starts. Entities missing from
    `incoming` are unchanged.

    Args:
        current: the dimension's current versions.
        incoming: any number of extracts, with each row's load date as `effective_date`. A load
            date must not precede the start of the entity's current version.

    Returns:
        Dimension rows; new versions have a null surrogate key. The `observed` column is false for
        an existing version that is only being expired.
    """
    surrogate_key = dimension.key
    natural_key = dimension.id
    timeline_df = current.unionByName(conform_to_schema(incoming, dimension.table))
    timeline_df = timeline_df.withColumn("observed", col(surrogate_key).isNull())

    entity_window = Window.partitionBy(natural_key).orderBy(
        "effective_date", "observed", "extract_date"
    )
    tracked = struct(*dimension.tracked)
    changes_df = timeline_df.withColumn(
        "_same", tracked.eqNullSafe(lag(tracked).over(entity_window))
    )
    changes_df = changes_df.filter(~col("_same"))

    load_date_window = Window.partitionBy(natural_key, "effective_date")
    next_effective_date = lead("effective_date").over(entity_window)
    deduplicated_df = changes_df.withColumns(
        {
            "_overwritten": next_effective_date.eqNullSafe(col("effective_date")),
            **{
                name: F.max(name).over(load_date_window)
                for name in (surrogate_key, "key_range", "version")
            },
            "overwrites": F.sum(col("overwrites") + 1).over(load_date_window) - 1,
        }
    ).filter(~col("_overwritten"))

    first_version = coalesce(first("version").over(entity_window), lit(1))
    versions_df = deduplicated_df.withColumns(
        {
            "version": first_version + row_number().over(entity_window) - 1,
            "expiry_date": coalesce(date_sub(next_effective_date, 1), lit(END_OF_TIME)),
            "is_current": next_effective_date.isNull(),
        }
    )
    return versions_df.filter(col("observed") | ~col("is_current")).drop(
        "_same", "_overwritten"
    )


def link_to_employees(
    changes: DataFrame, employees: DataFrame, link: EmployeeLink
) -> DataFrame:
    """Link each incoming version to the employee version valid on its effective date.

    Versions that are only being expired keep their foreign key, so later changes to an employee
    never cascade to their reports.
    """
    version_struct = struct("employee_key", "version", "effective_date", "expiry_date")
    versions_df = employees.select("employee_id", version_struct.alias("linked"))
    is_effective = expr(
        "effective_date BETWEEN linked.effective_date AND linked.expiry_date"
    )
    link_exprs = {
        link.key: expr(f"if(observed, linked.employee_key, {link.key})"),
        link.version: expr(f"if(observed, linked.version, {link.version})"),
    }
    joined_df = lookup(
        changes, versions_df, {link.employee_id: "employee_id"}, where=is_effective
    )
    return joined_df.withColumns(link_exprs).drop("linked")


def preview_changes(
    current: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a snapshot load, returning each `action` with the `old` and `new` tracked values."""
    tracked = struct(*dimension.tracked)
    joined_df = incoming.select(dimension.id, tracked.alias("new")).join(
        current.select(dimension.id, tracked.alias("old")), dimension.id, "left"
    )
    action = when(col("old").isNull(), "insert").otherwise("change")
    return joined_df.filter(~col("new").eqNullSafe(col("old"))).withColumn(
        "action", action
    )
