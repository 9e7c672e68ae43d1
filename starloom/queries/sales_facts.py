"""Loads for the sales fact table and its staging and summary tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from starloom.model.derived import (
    KEYED_LINES,
    STG_ORDER_ITEMS,
    STG_ORDERS,
    YEARLY_SALES,
)
from starloom.model.star import FACT_SALES, PRODUCT, WEB_CUSTOMER
from starloom.operators.joins import join_headers_to_lines
from starloom.operators.sales import deduplicate_lines
from starloom.plans.dimensions import load_dimensions
from starloom.plans.full_load import run_late_lines_load, run_order_load
from starloom.plans.marts import refresh_yearly_sales
from starloom.plans.run import LoadRun
from starloom.plans.sales import load_web_sales
from starloom.plans.staged_load import get_high_watermark, stage_orders
from starloom.plans.writes import append_with_surrogate_keys
from starloom.queries.schedule import FIRST_RUN_DAY, LAST_RUN_DAY, build_two_run_inputs
from starloom.reports.star import WarehouseStarSchema
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

AMOUNTS = ("discount_amount", "sales_amount", "cost_amount", "profit_amount")
FIRST_SUMMARY_DAY = date(2023, 7, 1)


def fact_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all orders into the sales fact table with current dimension keys and exact amounts."""
    warehouse = Warehouse.temporary(spark)
    run_order_load(Extracts(spark, source_dir), warehouse, LAST_RUN_DAY)
    facts = WarehouseStarSchema(warehouse).sales(PRODUCT.showing("unit_price"))
    return facts.select(
        "order_id",
        "product_id",
        "customer_id",
        "employee_id",
        "store_id",
        "date_key",
        "product_key",
        "customer_key",
        "employee_key",
        "store_key",
        col("product.unit_price").alias("list_price"),
        "quantity",
        "unit_price",
        *AMOUNTS,
    )


def fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact table in two incremental runs, each skipping orders already loaded."""
    warehouse = Warehouse.temporary(spark)
    for extracts, run_date in build_two_run_inputs(Extracts(spark, source_dir)):
        run_order_load(extracts, warehouse, run_date)
    return warehouse.read(FACT_SALES).select(
        "order_id",
        "product_id",
        "load_run",
        "quantity",
        "sales_amount",
        "profit_amount",
    )


def fact_sales_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill loaded orders with late-arriving lines or products and return the added fact rows."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run_order_load(extracts.up_to(FIRST_RUN_DAY), warehouse, FIRST_RUN_DAY)
    backfill = run_late_lines_load(extracts, warehouse, LAST_RUN_DAY)
    cause = when(col("extract_date") > lit(FIRST_RUN_DAY), "late_line")
    return (
        warehouse.read(FACT_SALES)
        .filter(col("load_run") == backfill.number)
        .withColumn("cause", cause.otherwise("late_product"))
        .select(
            "order_id",
            "product_id",
            "cause",
            "quantity",
            "sales_amount",
            "profit_amount",
        )
    )


def fact_sales_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all web orders into the sales fact table with a flat margin and no store or employee."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run = LoadRun.start(warehouse, LAST_RUN_DAY)
    load_dimensions(warehouse, extracts, [PRODUCT, WEB_CUSTOMER], run)
    load_web_sales(warehouse, extracts["web_orders"], extracts["web_order_items"], run)
    return warehouse.read(FACT_SALES).select(
        "order_id",
        "product_id",
        "customer_id",
        "date_key",
        "product_key",
        "customer_key",
        "quantity",
        "unit_price",
        *AMOUNTS,
    )


def stage_orders_since_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage web orders on or after the latest till sale date and return them with their items."""
    warehouse, watermark = _stage_since_last_till_sale(spark, source_dir)
    items = warehouse.read(STG_ORDER_ITEMS).withColumn("has_item", lit(True))
    return join_headers_to_lines(items, warehouse.read(STG_ORDERS), "order_id").select(
        lit(watermark).alias("mark"),
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        isnotnull("has_item").alias("has_item"),
        "product_id",
        "quantity",
        "unit_price",
    )


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage web orders on or after the latest till sale date and return the staged items."""
    warehouse, _ = _stage_since_last_till_sale(spark, source_dir)
    return warehouse.read(STG_ORDER_ITEMS)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign surrogate keys to order lines in one gapless sequence across two batches."""
    details = Extracts(spark, source_dir)["order_details"]
    warehouse = Warehouse.temporary(spark)
    in_first_run = col("extract_date") <= lit(FIRST_RUN_DAY)
    for batch, batch_filter in enumerate((in_first_run, ~in_first_run), start=1):
        lines = deduplicate_lines(details.filter(batch_filter)).withColumn(
            "batch", lit(batch)
        )
        append_with_surrogate_keys(warehouse, KEYED_LINES, lines)
    return warehouse.read(KEYED_LINES)


def sales_summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and refresh the yearly till sales summary, labelling rows kept, inserted or updated."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    refresh_yearly_sales(warehouse, extracts.up_to(FIRST_SUMMARY_DAY)["till_sales"])
    refresh_yearly_sales(warehouse, extracts["till_sales"])
    outcome = (
        when(col("last_extract") <= lit(FIRST_SUMMARY_DAY), "kept")
        .when(col("first_extract") > lit(FIRST_SUMMARY_DAY), "inserted")
        .otherwise("updated")
    )
    summary = warehouse.read(YEARLY_SALES).withColumn("outcome", outcome)
    return summary.drop("first_extract", "last_extract")


def _stage_since_last_till_sale(
    spark: SparkSession, source_dir: str
) -> tuple[Warehouse, date]:
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    watermark = get_high_watermark(extracts["till_sales"])
    stage_orders(warehouse, extracts, watermark, LoadRun.start(warehouse, LAST_RUN_DAY))
    return warehouse, watermark
