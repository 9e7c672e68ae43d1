"""Staged incremental load of web orders, based on a high watermark."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.functions.dates import INITIAL_WATERMARK
from starloom.model.derived import STG_ORDER_ITEMS, STG_ORDERS
from starloom.model.star import FACT_SALES, PRODUCT, WEB_CUSTOMER
from starloom.operators.joins import lookup
from starloom.plans.dimensions import load_dimensions, load_snapshots
from starloom.plans.run import LoadRun
from starloom.plans.sales import load_web_sales, read_sales_facts
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse


def run_staged_load(
    extracts: Extracts, warehouse: Warehouse, run_day: date, **settings
) -> LoadRun:
    """Stage web orders from the watermark onward, merge their dimensions and append their facts.

    The run commits atomically, and the staging tables are empty before and after it. Late-arriving
    orders dated before the watermark are never loaded; use
    `quality.feeds.find_orders_behind_watermark` to detect them.

    Args:
        settings: `calendar`, `rates` and `on_step`, passed to `LoadRun`.
    """
    with warehouse.transaction() as transaction:
        run = LoadRun.start(transaction, run_day, **settings)
        load_customers = partial(
            load_snapshots, transaction, extracts, [WEB_CUSTOMER], run.day
        )
        run_concurrently(
            transaction.spark,
            partial(
                stage_orders,
                transaction,
                extracts,
                get_web_sales_watermark(transaction),
                run,
            ),
            partial(
                run.step, "dim_customer", load_customers, extracts["web_customers"]
            ),
            partial(load_dimensions, transaction, extracts, [PRODUCT], run),
        )
        orders = transaction.read(STG_ORDERS)
        items = transaction.read(STG_ORDER_ITEMS)
        run.step(
            "fact_sales",
            partial(load_web_sales, transaction, orders, items, run),
            items,
        )
        transaction.truncate(STG_ORDERS, STG_ORDER_ITEMS)
    return run


def stage_orders(
    warehouse: Warehouse, extracts: Extracts, mark: date, run: LoadRun
) -> None:
    """Overwrite the staging tables with orders dated on or after `mark`, and their items.

    The watermark date itself is staged again because its data may have been incomplete.
    """
    orders = extracts["web_orders"]
    items = extracts["web_order_items"]
    with warehouse.transaction() as transaction:
        transaction.truncate(STG_ORDERS, STG_ORDER_ITEMS)
        recent_orders = orders.filter(col("order_date") >= lit(mark))
        run.step(
            STG_ORDERS.name,
            partial(transaction.append, STG_ORDERS, recent_orders),
            orders,
        )
        recent_items = lookup(
            items, transaction.read(STG_ORDERS), "order_id", "left_semi"
        )
        run.step(
            STG_ORDER_ITEMS.name,
            partial(transaction.append, STG_ORDER_ITEMS, recent_items),
            items,
        )


def get_high_watermark(facts: DataFrame) -> date:
    """Return the latest `transaction_time` as a date, or `INITIAL_WATERMARK` if there is none."""
    return (
        facts.agg(F.max("transaction_time").cast("date")).first()[0]
        or INITIAL_WATERMARK
    )


def get_web_sales_watermark(warehouse: Warehouse) -> date:
    """Return the web sales watermark. Usually only the latest month partition is scanned."""
    months = warehouse.partitions(FACT_SALES) | warehouse.partitions(FACT_SALES.archive)
    if not months:
        return INITIAL_WATERMARK
    facts = read_sales_facts(warehouse, "web")
    watermark = get_high_watermark(facts.filter(col("year_month") == max(months)))
    return get_high_watermark(facts) if watermark == INITIAL_WATERMARK else watermark
