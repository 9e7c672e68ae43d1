"""Nightly load for sources that deliver incremental extracts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.model.derived import FACT_MOVEMENTS, RECEIVED_ORDERS
from starloom.model.star import STAR_TABLES
from starloom.model.table import Dimension, Table
from starloom.operators.joins import lookup
from starloom.plans.arrivals import filter_since_watermark, take_arrivals
from starloom.plans.dimensions import load_dimensions
from starloom.plans.full_load import ORDER_DIMENSIONS, load_facts
from starloom.plans.run import LoadRun
from starloom.plans.sales import IncrementalStrategy
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Transaction, Warehouse


def run_nightly_load(
    extracts: Extracts, warehouse: Warehouse, run_day: date, **settings
) -> LoadRun:
    """Load the rows that arrived since the last run, committing data and watermarks atomically.

    Earlier rows are optional in `extracts`: the warehouse retains the orders and movements that
    later rows may reference. Unlike the full load, this loads a line as soon as its dependencies
    are available, even if its order already has facts. Rejected rows are quarantined and retried on
    every run. The load is idempotent.

    Args:
        settings: the `calendar`, `rates` and `on_step` options for `LoadRun`.
    """
    with warehouse.transaction() as transaction:
        run = LoadRun.start(transaction, run_day, **settings)
        transaction.create(*STAR_TABLES.values())
        orders, movements, _ = run_concurrently(
            transaction.spark,
            partial(
                _ingest_new_rows, transaction, RECEIVED_ORDERS, extracts["store_orders"]
            ),
            partial(
                _ingest_new_rows,
                transaction,
                FACT_MOVEMENTS,
                extracts["inventory_transactions"],
            ),
            partial(_merge_dimensions, transaction, extracts, run),
        )
        load_facts(
            transaction,
            orders,
            extracts["order_details"],
            movements,
            run,
            IncrementalStrategy.NEW_LINES,
        )
    return run


def _merge_dimensions(
    transaction: Transaction, extracts: Extracts, run: LoadRun
) -> None:
    """Stage and merge new rows, so the merge, quarantine and audit share one scan per source."""

    def stage_new_rows(dimension: Dimension, scratch: ScratchSpace) -> DataFrame:
        watermark_name = f"{dimension.table.name}.{dimension.source}.received"
        with take_arrivals(
            transaction, watermark_name, extracts[dimension.source]
        ) as incoming:
            return scratch.save(incoming)

    with ScratchSpace(transaction.spark) as scratch:
        staged_by_source = {
            dimension.source: stage_new_rows(dimension, scratch)
            for dimension in ORDER_DIMENSIONS
        }
        staged_extracts = extracts.with_frames(**staged_by_source)
        merge = partial(
            load_dimensions, transaction, staged_extracts, ORDER_DIMENSIONS, run
        )
        run.step("dimensions", merge, *staged_by_source.values())


def _ingest_new_rows(
    transaction: Transaction, table: Table, rows: DataFrame
) -> DataFrame:
    """Append the rows that are not already stored and return the full table."""
    watermark_name = f"{table.name}.received"
    existing_keys = filter_since_watermark(
        transaction, watermark_name, transaction.read(table)
    ).select(*table.key)
    with take_arrivals(transaction, watermark_name, rows) as incoming:
        new_rows = lookup(
            incoming, existing_keys, table.key, "left_anti", hot_keys=False
        )
        transaction.append(table, new_rows)
    return transaction.read(table)
