"""Queries for the inventory fact table and stock levels over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starloom.functions.dates import ORDER_CALENDAR
from starloom.model.derived import MONTH_END_STOCK
from starloom.model.star import (
    FACT_INVENTORY,
    PRODUCT,
    STOCK_GRAIN,
    STOCK_QUANTITIES,
    STORE,
)
from starloom.operators.members import get_latest_state
from starloom.operators.stock import STOCK_ITEM_KEY, on_order, running_balance
from starloom.plans.dimensions import load_dimensions
from starloom.plans.inventory import fill_on_order, load_new_movements
from starloom.plans.run import LoadRun
from starloom.plans.writes import replace_table
from starloom.queries.schedule import LAST_RUN_DAY, build_two_run_inputs
from starloom.reports import stock
from starloom.sources.extracts import Extracts
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse


def fact_inventory_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily net, received and sold units by product and store, valued at current prices."""
    warehouse = Warehouse.temporary(spark)
    _run_inventory_load(Extracts(spark, source_dir), warehouse, LAST_RUN_DAY)
    return warehouse.read(FACT_INVENTORY).select(
        "date_key",
        *STOCK_ITEM_KEY,
        *STOCK_QUANTITIES,
        "quantity_on_order",
        "stock_value"
    )


def fact_inventory_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run two inventory loads and return each fact row with its outcome in the second upsert."""
    warehouse = Warehouse.temporary(spark)
    for extracts, day in build_two_run_inputs(Extracts(spark, source_dir)):
        last_run = _run_inventory_load(extracts, warehouse, day)
    outcome = (
        when(col("first_run") == last_run.number, "inserted")
        .when(col("load_run") == last_run.number, "updated")
        .otherwise("kept")
    )
    return warehouse.read(FACT_INVENTORY).select(
        *STOCK_GRAIN, *STOCK_QUANTITIES, "stock_value", outcome.alias("outcome")
    )


def fact_inventory_on_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inventory facts after backfilling the daily quantity on order from suppliers."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    _run_inventory_load(extracts, warehouse, LAST_RUN_DAY)
    fill_on_order(warehouse, extracts["inventory_transactions"])
    facts = warehouse.read(FACT_INVENTORY)
    return facts.select(*STOCK_GRAIN, "quantity_on_hand", "quantity_on_order")


def inventory_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return opening and closing stock by product and store for each day with a movement."""
    return running_balance(Extracts(spark, source_dir)["inventory_transactions"])


def inventory_on_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outstanding supplier order quantities for each day with a movement."""
    return on_order(Extracts(spark, source_dir)["inventory_transactions"])


def inventory_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return month-end stock snapshots, valued at the prices in effect at the time."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    movements = extracts["inventory_transactions"]
    products = extracts["products"]
    snapshot = stock.month_end_stock(movements, products, ScratchSpace(spark))
    replace_table(warehouse, MONTH_END_STOCK, snapshot)
    return warehouse.read(MONTH_END_STOCK).drop(MONTH_END_STOCK.partition)


def stockout_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stockout periods for each product and store."""
    return stock.stockout_spells(Extracts(spark, source_dir)["inventory_transactions"])


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute inventory turnover and days of supply by product, store and year."""
    return stock.turnover(Extracts(spark, source_dir)["inventory_transactions"])


def stock_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lot's remaining quantity and age as of the last calendar date, using FIFO."""
    movements = Extracts(spark, source_dir)["inventory_transactions"]
    return stock.aged_lots(movements, ORDER_CALENDAR.last, ScratchSpace(spark))


def sales_stock_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare units ordered, received and issued by month, store and category."""
    extracts = Extracts(spark, source_dir)
    return stock.drill_across(
        extracts["store_orders"],
        extracts["order_details"],
        extracts["inventory_transactions"],
        get_latest_state(extracts, PRODUCT),
    )


def _run_inventory_load(extracts: Extracts, warehouse: Warehouse, day: date) -> LoadRun:
    run = LoadRun.start(warehouse, day)
    load_dimensions(warehouse, extracts, [PRODUCT, STORE], run)
    load_new_movements(warehouse, extracts["inventory_transactions"], run)
    return run
