"""Uniqueness and referential integrity checks that fail a load before it commits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.model.star import STAR_TABLES
from starloom.model.table import Dimension, Table
from starloom.operators.constraints import (
    find_missing_parents,
    find_duplicate_keys,
    require_none,
)
from starloom.operators.members import members_from_warehouse
from starloom.sources.rows import union_all
from starloom.sources.warehouse import Warehouse


def read_parent_tables(warehouse: Warehouse, table: Table) -> dict[str, DataFrame]:
    """Return the referenced dimension table for each foreign key column of `table`."""
    return {
        column: warehouse.read(STAR_TABLES[parent])
        for column, parent in table.parents.items()
        if parent in STAR_TABLES
    }


def verify_references(
    warehouse: Warehouse, table: Table, rows: DataFrame | None = None
) -> None:
    """Check that every dimension key referenced by `rows` (default: the stored table) exists."""
    rows = warehouse.read(table) if rows is None else rows
    orphaned_keys = find_missing_parents(rows, read_parent_tables(warehouse, table))
    require_none(orphaned_keys, f"{table.name} has keys that are in no dimension")


def verify_dimension_keys(
    warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> None:
    """Check that surrogate keys are unique and each entity has at most one current version.

    Either violation would silently duplicate fact rows in joins.
    """

    def select_key_values(
        rows: DataFrame, dimension: Dimension, column: str
    ) -> DataFrame:
        qualified_name = lit(f"{dimension.source}.{column}")
        return rows.select(qualified_name.alias("column"), col(column).alias("value"))

    get_members = members_from_warehouse(warehouse)
    surrogate_keys = [
        select_key_values(warehouse.read(dim.table), dim, dim.key) for dim in dimensions
    ]
    current_ids = [
        select_key_values(get_members(dim), dim, dim.id) for dim in dimensions
    ]
    duplicates = find_duplicate_keys(
        union_all(surrogate_keys + current_ids), ["column", "value"]
    )
    require_none(duplicates, "dimension keys are not unique")
