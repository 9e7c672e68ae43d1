"""Routine maintenance job for a sales fact table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from starloom.functions.money import gross_amount
from starloom.functions.rules import any_of
from starloom.maintenance.archive import archive_facts, read_with_archive
from starloom.maintenance.files import compact, partition_sizes
from starloom.maintenance.statistics import refresh_statistics
from starloom.model.star import FACT_SALES
from starloom.model.table import Table
from starloom.operators.constraints import flag_orphans
from starloom.plans.integrity import read_parent_tables
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse


def run_maintenance(
    warehouse: Warehouse,
    cutoff: date,
    fact: Table = FACT_SALES,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Archive the rows before `cutoff`, compact the rest, refresh statistics, and validate.

    Invalid rows are reported but never removed. The job is idempotent: a rerun changes no rows.

    Args:
        parents: maps each foreign key column to a DataFrame whose first column holds the valid
            keys. Defaults to the warehouse's dimension tables.

    Returns:
        The stored validation report.
    """
    archive_facts(warehouse, fact, cutoff)
    compact(warehouse, fact)
    with warehouse.transaction() as transaction:
        parents = read_parent_tables(transaction, fact) if parents is None else parents
        report = validate_sales(read_with_archive(transaction, fact), parents)
        report_table = Table.like(f"{fact.name}_validation", report.schema)
        run_concurrently(
            transaction.spark,
            lambda: refresh_statistics(transaction, fact),
            lambda: transaction.overwrite(report_table, report),
        )
    return warehouse.read(report_table)


def compact_receipts(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Compact a POS sales fact table and report each month's control totals and file counts."""

    def get_file_counts(alias: str) -> DataFrame:
        return partition_sizes(warehouse, fact).selectExpr(
            fact.partition, f"file_count AS {alias}"
        )

    counts_before = get_file_counts("files_before")
    compact(warehouse, fact)
    return (
        warehouse.read(fact)
        .groupBy(fact.partition)
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction_id").alias("receipts"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("sales_amount").alias("total_sales"),
        )
        .join(counts_before, fact.partition)
        .join(get_file_counts("files_after"), fact.partition)
    )


def validate_sales(sales_df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with null keys, orphaned keys or unreconciled amounts, by tier and year."""
    year = F.year("transaction_time").alias("year")
    is_unbalanced = col("sales_amount") + col("discount_amount") != gross_amount()
    flagged_df = flag_orphans(sales_df, parents)
    return flagged_df.groupBy("tier", year).agg(
        count("*").alias("row_count"),
        F.sum("sales_amount").alias("total_sales"),
        count_if(any_of(map(isnull, parents))).alias("null_key_rows"),
        count_if("is_orphan").alias("orphan_rows"),
        count_if(is_unbalanced).alias("unbalanced_rows"),
    )
