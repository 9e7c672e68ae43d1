"""Full load: the date dimension, four SCD Type 2 dimensions, order sales and inventory."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.model.star import CUSTOMER, EMPLOYEE, PRODUCT, STAR_TABLES, STORE
from starloom.operators.joins import found_in
from starloom.plans.dimensions import load_dimensions
from starloom.plans.integrity import verify_dimension_keys
from starloom.plans.inventory import (
    fill_on_order,
    load_new_movements,
    get_new_movements,
)
from starloom.plans.run import LoadRun
from starloom.plans.sales import (
    IncrementalStrategy,
    load_new_order_sales,
    load_order_sales,
    get_new_order_lines,
)
from starloom.reports.views import publish_views_on_commit
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

ORDER_DIMENSIONS = (PRODUCT, CUSTOMER, EMPLOYEE, STORE)


def run_full_load(
    extracts: Extracts,
    warehouse: Warehouse,
    run_day: date,
    commit_before: Sequence[date] = (),
    on_order: bool = False,
    **settings,
) -> LoadRun:
    """Bring a new or existing warehouse up to date with the order system.

    Each step processes the rows that arrived since its last run, retries rejected rows, and skips
    rows already loaded. Dimensions are committed before facts. The load is therefore idempotent,
    and an interrupted run can be resumed by rerunning it. To make the whole run atomic, pass a
    transaction as the warehouse.

    Args:
        commit_before: cutoff dates for a long backfill. Sales before each cutoff are committed
            separately, so a failure loses only the batch in progress.
        on_order: also populate `quantity_on_order`, which requires a full scan of the movements.
        settings: the `calendar`, `rates`, `on_step` and `count_reads` options for `LoadRun`.
    """
    with warehouse.transaction() as transaction:
        run = LoadRun.start(transaction, run_day, **settings)
        transaction.create(*STAR_TABLES.values())
        load = partial(load_dimensions, transaction, extracts, ORDER_DIMENSIONS, run)
        run.step(
            "dimensions", load, *(extracts[dim.source] for dim in ORDER_DIMENSIONS)
        )
        verify_dimension_keys(transaction, ORDER_DIMENSIONS)

    orders = extracts["store_orders"]
    details = extracts["order_details"]
    for cutoff_date in sorted(commit_before):
        batch_orders = orders.filter(col("order_date") < lit(cutoff_date))
        batch_lines = found_in(details, batch_orders, "order_id")
        load = partial(
            load_order_sales, warehouse, batch_orders, batch_lines, run, verify=True
        )
        run.step(f"fact_sales before {cutoff_date}", load, batch_lines)

    movements = extracts["inventory_transactions"]
    with warehouse.transaction() as transaction:
        load_facts(transaction, orders, details, movements, run)
        if on_order:
            fill_on_order(transaction, movements)

    publish_views_on_commit(warehouse, "vw_sales_analysis")
    return run


def load_facts(
    warehouse: Warehouse,
    orders: DataFrame,
    details: DataFrame,
    movements: DataFrame,
    run: LoadRun,
    strategy: IncrementalStrategy = IncrementalStrategy.NEW_ORDERS,
) -> None:
    """Load and verify new order lines and stock movements concurrently, in one transaction."""
    with warehouse.transaction() as transaction:
        load_sales = partial(
            load_new_order_sales,
            transaction,
            orders,
            details,
            run,
            strategy,
            verify=True,
        )
        load_stock = partial(
            load_new_movements, transaction, movements, run, verify=True
        )
        run_concurrently(
            transaction.spark,
            partial(
                run.step,
                "fact_sales",
                load_sales,
                get_new_order_lines(transaction, details, strategy),
            ),
            partial(
                run.step,
                "fact_inventory",
                load_stock,
                get_new_movements(transaction, movements),
            ),
        )


def run_order_load(
    extracts: Extracts,
    warehouse: Warehouse,
    run_day: date,
    strategy: IncrementalStrategy = IncrementalStrategy.NEW_ORDERS,
    **settings,
) -> LoadRun:
    """Load only the dimensions and order sales, in one transaction."""
    with warehouse.transaction() as transaction:
        run = LoadRun.start(transaction, run_day, **settings)
        load_dimensions(transaction, extracts, ORDER_DIMENSIONS, run)
        orders = extracts["store_orders"]
        details = extracts["order_details"]
        load_new_order_sales(transaction, orders, details, run, strategy)
    return run


def run_late_lines_load(
    extracts: Extracts, warehouse: Warehouse, run_day: date, **settings
) -> LoadRun:
    """Backfill lines that could not be loaded with their orders, which the full load skips."""
    return run_order_load(
        extracts, warehouse, run_day, IncrementalStrategy.LATE_LINES, **settings
    )
