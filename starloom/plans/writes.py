"""Write helpers shared across loads: overwrite, append, upsert and quarantine."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from starloom.functions.rules import build_null_checks, verdict
from starloom.model.derived import get_quarantine_table
from starloom.model.star import LOAD_RUN
from starloom.model.table import Table
from starloom.operators.joins import anti_join
from starloom.operators.keys import assign_keys
from starloom.operators.merge import upsert
from starloom.session import run_concurrently
from starloom.sources.rows import conform_to_schema
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Partition, Warehouse


def get_affected_partitions(df: DataFrame, table: Table) -> set[Partition]:
    """Collect the distinct partition values in `df`, at most one per calendar month."""
    return {row[0] for row in df.select(table.partition).distinct().collect()}


def replace_table(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    with warehouse.transaction() as transaction:
        return transaction.overwrite(table, df)


def append_positional(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    """Append rows, matching columns by position rather than by name."""
    with warehouse.transaction() as transaction:
        return transaction.append(table, df.toDF(*table.columns))


def append_with_surrogate_keys(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> int:
    """Append rows with the next surrogate keys, assigned in `table.key` order."""
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        last_key = transaction.last_key(table)
        keyed = assign_keys(df, table.generated_key, table.key, scratch, last_key)
        return transaction.append(table, keyed.rows)


def upsert_table(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    delete: Column | None = None,
    arranged: bool = False,
) -> None:
    """Upsert on the table's key, rewriting only the affected partitions.

    Args:
        changes: one row per key. Read several times, so it should be materialized.
        delete: condition identifying changes that delete the existing row.
        arranged: whether `changes` is sorted by partition, avoiding a shuffle on the first load.
    """
    with warehouse.transaction() as transaction:
        is_first_load, affected_partitions = not transaction.has_rows(table), None
        if not is_first_load:
            affected_partitions = (
                get_affected_partitions(changes, table) if table.partition else None
            )
            if not affected_partitions and changes.isEmpty():
                return
        merged = upsert(
            transaction.read(table, affected_partitions), changes, table.key, delete
        )
        transaction.overwrite(
            table, merged, affected_partitions, arranged=arranged and is_first_load
        )


def quarantine(warehouse: Warehouse, table: Table, rejected: DataFrame) -> int:
    """Append rejected rows, skipping those already quarantined for the same reasons."""
    match_keys = [column for column in table.columns if column != LOAD_RUN.name]
    with warehouse.transaction() as transaction:
        df = conform_to_schema(rejected, table)
        if transaction.has_rows(table):
            df = anti_join(df, transaction.read(table), match_keys, nulls_match=True)
        # Rejected rows are sparse in the input, so rebalance to avoid one small file per task.
        return transaction.append(table, df.hint("rebalance"), arranged=True)


def append_checked(
    warehouse: Warehouse, table: Table, df: DataFrame, load_time: datetime | None = None
) -> int:
    """Append by column name, applying defaults and quarantining rows missing a required value."""
    validated = conform_to_schema(df, table, load_time).withColumns(
        verdict(build_null_checks(table.required))
    )
    with warehouse.transaction() as transaction:
        rows_written, _ = run_concurrently(
            transaction.spark,
            lambda: transaction.append(table, validated.filter("accepted")),
            lambda: quarantine(
                transaction,
                get_quarantine_table(table),
                validated.filter("NOT accepted"),
            ),
        )
    return rows_written
