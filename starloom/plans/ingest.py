"""Ingest CSV deliveries into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, to_csv

from starloom.functions.rules import build_null_checks, verdict
from starloom.model.star import REASONS
from starloom.model.table import Table, text
from starloom.operators.history import get_latest_rows
from starloom.operators.joins import anti_join
from starloom.plans.writes import quarantine
from starloom.sources.csv_files import RAW_RECORD, read_csv
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Transaction, Warehouse


def get_delivery_quarantine(table: Table) -> Table:
    """Return the delivery quarantine table: record ID (if parsed), raw text and reject reasons."""
    fields = (*table.optional(table.columns[0]), text(RAW_RECORD), REASONS)
    return Table(f"{table.name}_unusable", fields)


def append_delivery(warehouse: Warehouse, table: Table, path: str) -> int:
    """Append a delivery's records, skipping existing keys if the table has a key."""
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        records = _parse_and_quarantine(transaction, table, path, scratch)
        if table.key:
            records = anti_join(records, transaction.read(table), table.key)
        return transaction.append(table, records)


def upsert_delivery(warehouse: Warehouse, table: Table, path: str) -> int:
    """Upsert a delivery into a master table that holds the latest row for each entity.

    The row with the latest `extract_date` is kept, so deliveries may be out of order or replayed.
    """
    entity_key = [column for column in table.key if column != "extract_date"]
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        records = _parse_and_quarantine(transaction, table, path, scratch)
        merged = get_latest_rows(
            transaction.read(table).unionByName(records), *entity_key
        )
        return transaction.overwrite(table, merged)


def read_delivered_records(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return all delivered records with an `accepted` flag. Rejected records keep only their ID."""
    snapshot = warehouse.snapshot()
    accepted = snapshot.read(table).withColumn("accepted", lit(True))
    quarantined = snapshot.read(get_delivery_quarantine(table))
    rejected = quarantined.select(table.columns[0], lit(False).alias("accepted"))
    return rejected.unionByName(accepted, allowMissingColumns=True)


def _parse_and_quarantine(
    transaction: Transaction, table: Table, path: str, scratch: ScratchSpace
) -> DataFrame:
    """Parse the files once, quarantine malformed or incomplete records, and return valid ones."""
    rules = {
        "unreadable": col(RAW_RECORD).isNotNull(),
        **build_null_checks(table.required),
    }
    validated = read_csv(transaction.spark, path, table).withColumns(
        verdict(rules, implied_by=dict.fromkeys(table.required, "unreadable"))
    )
    records, metrics = scratch.save_measured(
        validated, rejected=count_if(~col("accepted"))
    )
    if metrics["rejected"]:
        record_text = coalesce(RAW_RECORD, to_csv(struct(*table.columns)))
        rejected = records.filter("NOT accepted").withColumn(RAW_RECORD, record_text)
        quarantine(transaction, get_delivery_quarantine(table), rejected)
    return records.filter("accepted").select(table.columns)
