"""Build dimension members from extracts and join them to facts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from starloom.functions.rules import build_null_checks, verdict
from starloom.functions.text import split_name
from starloom.model.star import CURRENT_PARTITIONS, PRODUCT, WEB_CUSTOMER
from starloom.model.table import Dimension
from starloom.operators.history import get_latest_rows
from starloom.operators.joins import lookup
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

# Returns the current row of each dimension member, with its id, key and attributes. Returning None
# skips the lookup and leaves the ids unvalidated, for callers that join the dimension later.
MemberProvider = Callable[[Dimension], DataFrame | None]

# Dimensions with validation rules that can reject extract rows.
VALIDATED_DIMENSIONS = (PRODUCT, WEB_CUSTOMER)


def validate_dimension_rows(extracts: Extracts, dimension: Dimension) -> DataFrame:
    """Return all extract rows, mapped to the dimension's attributes, with validation results.

    Product rows require a known category, and web customer rows require a name.
    """
    df, rules = extracts[dimension.source], {}
    if dimension == PRODUCT:
        categories_df = extracts["categories"].select("category_id", "category_name")
        df = lookup(df, categories_df, "category_id")
        rules = {"category": col("category_name").isNull()}
    elif dimension == WEB_CUSTOMER:
        df = df.distinct().withColumns(split_name("name"))
        rules = build_null_checks(["name"])
    return df.withColumns(verdict(rules))


def get_valid_dimension_rows(extracts: Extracts, dimension: Dimension) -> DataFrame:
    """Return the dimension's rows that pass validation, across all extracts."""
    return (
        validate_dimension_rows(extracts, dimension)
        .filter("accepted")
        .drop("accepted", "reasons")
    )


def get_latest_state(extracts: Extracts, dimension: Dimension) -> DataFrame:
    """Return the latest valid row for each entity."""
    return get_latest_rows(get_valid_dimension_rows(extracts, dimension), dimension.id)


def members_from_extracts(extracts: Extracts) -> MemberProvider:
    """Return a provider backed by extracts. With one row per entity, the id serves as the key."""
    return lambda dimension: get_latest_state(extracts, dimension).withColumns(
        {
            dimension.key: col(dimension.id),
            "origin": lit(dimension.origin).cast("string"),
        }
    )


def members_from_warehouse(warehouse: Warehouse) -> MemberProvider:
    """Return a provider that reads current warehouse versions without scanning expired ones."""
    return lambda dimension: filter_by_origin(
        warehouse.read(dimension.table, CURRENT_PARTITIONS), dimension
    )


def member_keys_from_warehouse(
    warehouse: Warehouse, *attributes: str
) -> MemberProvider:
    """Like `members_from_warehouse`, but select only the id, key and any available `attributes`."""

    def select_member_columns(dimension: Dimension) -> DataFrame:
        attribute_cols = [
            name for name in attributes if name in dimension.table.columns
        ]
        return members_from_warehouse(warehouse)(dimension).select(
            dimension.id, dimension.key, *attribute_cols
        )

    return select_member_columns


def filter_by_origin(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter to the dimension's source system, since several systems may share one table."""
    return (
        versions.filter(col("origin") == dimension.origin)
        if dimension.origin
        else versions
    )


def join_dimensions(
    df: DataFrame, members: MemberProvider, *dimensions: Dimension
) -> DataFrame:
    """Look up each id, adding `<role>_key` and the member's attributes as the struct `<role>`.

    Both are null for a null or unknown id.
    """
    for dimension in dimensions:
        members_df = members(dimension)
        if members_df is None:
            df = df.withColumn(dimension.key, col(dimension.id))
        else:
            attributes = struct("*").alias(dimension.role)
            lookup_df = members_df.select(dimension.id, dimension.key, attributes)
            df = lookup(df, lookup_df, dimension.id)
    return df
