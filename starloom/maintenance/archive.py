"""Move old fact rows to an archive table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.model.table import Table
from starloom.sources.warehouse import Warehouse


def archive_facts(warehouse: Warehouse, fact: Table, cutoff: date) -> int:
    """Move rows dated before `cutoff` to the archive table and return the number of rows moved.

    Both tables are updated in one atomic commit, so each row is always in exactly one of them. Full
    monthly partitions are moved without copying data; only a month split by the cutoff is rewritten.
    """
    cutoff_month = cutoff.year * 100 + cutoff.month
    before_cutoff = col(fact.dated_by) < lit(cutoff)
    with warehouse.transaction() as transaction:
        dated_partitions = transaction.partitions(fact) - {None}
        full_months = {month for month in dated_partitions if month < cutoff_month}
        moved_count = transaction.read(fact, full_months).count()
        transaction.archive(fact, full_months)
        cutoff_month_df = transaction.read(fact, [cutoff_month])
        appended_count = transaction.append(
            fact.archive, cutoff_month_df.filter(before_cutoff), arranged=True
        )
        if appended_count:
            transaction.overwrite(
                fact,
                cutoff_month_df.filter(~before_cutoff),
                [cutoff_month],
                arranged=True,
            )
        return moved_count + appended_count


def read_with_archive(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Union a fact table with its archive, adding a `tier` column of 'live' or 'archive'."""
    snapshot = warehouse.snapshot()
    live_df = snapshot.read(fact).withColumn("tier", lit("live"))
    return live_df.unionByName(
        snapshot.read(fact.archive).withColumn("tier", lit("archive"))
    )
