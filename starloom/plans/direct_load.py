"""Direct load: populate the star schema from prebuilt sales rows and stock levels."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.dates import POS_CALENDAR, Period
from starloom.model.derived import REJECTED_INVENTORY, REJECTED_SALES
from starloom.model.star import (
    CUSTOMER,
    FACT_INVENTORY,
    FACT_SALES,
    PRODUCT,
    STAR_TABLES,
    STORE,
)
from starloom.plans.dimensions import load_dimensions
from starloom.plans.inventory import load_inventory
from starloom.plans.run import LoadRun, StepListener
from starloom.plans.sales import load_till_sales
from starloom.reports.views import publish_views_on_commit
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

TILL_DIMENSIONS = (PRODUCT, CUSTOMER, STORE)


def run_direct_load(
    extracts: Extracts,
    warehouse: Warehouse,
    run_day: date,
    stock_levels: DataFrame | None = None,
    rebuild: bool = False,
    calendar: Period = POS_CALENDAR,
    on_step: StepListener | None = None,
) -> LoadRun:
    """Create the star schema, then load its dimensions and POS sales in one transaction.

    Args:
        stock_levels: prebuilt inventory rows by day, product and store, with their quantities
            and optionally their `stock_value`.
        rebuild: truncate the star schema first. Readers see the old data until the load commits.
    """
    pos_sales = extracts["till_sales"]
    with warehouse.transaction() as transaction:
        run = LoadRun.start(transaction, run_day, calendar=calendar, on_step=on_step)
        transaction.create(*STAR_TABLES.values())
        if rebuild:
            transaction.truncate(
                *STAR_TABLES.values(), FACT_SALES.archive, FACT_INVENTORY.archive
            )
            transaction.truncate(REJECTED_SALES, REJECTED_INVENTORY)
        load = partial(load_dimensions, transaction, extracts, TILL_DIMENSIONS, run)
        run.step("dimensions", load, *(extracts[dim.source] for dim in TILL_DIMENSIONS))
        run.step(
            "fact_sales",
            partial(load_till_sales, transaction, pos_sales, run),
            pos_sales,
        )
        if stock_levels is not None:
            load = partial(load_inventory, transaction, stock_levels, run)
            run.step("fact_inventory", load, stock_levels)
    publish_views_on_commit(warehouse, "vw_daily_sales", "vw_inventory_status")
    return run
