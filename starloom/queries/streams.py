"""Streaming loads that replay historical extracts in batches until all input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model.derived import HOURLY_SALES, STOCK_LEVELS
from starloom.model.star import (
    FACT_INVENTORY,
    FACT_SALES,
    PRODUCT,
    STOCK_GRAIN,
    STOCK_QUANTITIES,
    STORE,
)
from starloom.plans.dimensions import load_dimensions
from starloom.plans.full_load import ORDER_DIMENSIONS
from starloom.plans.run import LoadRun
from starloom.queries.schedule import LAST_RUN_DAY
from starloom.sources.extracts import Extracts
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.streaming.replay import replay
from starloom.streaming.runner import Feed
from starloom.streaming.staging import PAIRED_ITEMS, stream_paired_items
from starloom.streaming.star import (
    stream_dimension,
    stream_inventory,
    stream_order_sales,
)
from starloom.streaming.totals import stream_hourly_sales, stream_stock_levels


def fact_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact table from a stream of order lines, including late-arriving ones."""
    extracts = Extracts(spark, source_dir)
    feed = _temporary_feed(spark)
    run = LoadRun.start(feed.warehouse, LAST_RUN_DAY)
    load_dimensions(feed.warehouse, extracts, ORDER_DIMENSIONS, run)
    start_stream = partial(stream_order_sales, extracts=extracts, run=run)
    replay(extracts, ["order_details"], feed, start_stream)
    return feed.warehouse.read(FACT_SALES).select(
        "order_id",
        "product_id",
        "date_key",
        "customer_id",
        "employee_id",
        "store_id",
        "quantity",
        "discount_amount",
        "sales_amount",
        "cost_amount",
        "profit_amount",
    )


def fact_inventory_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the daily inventory fact table from a stream of stock movements."""
    extracts = Extracts(spark, source_dir)
    feed = _temporary_feed(spark)
    run = LoadRun.start(feed.warehouse, LAST_RUN_DAY)
    load_dimensions(feed.warehouse, extracts, [PRODUCT, STORE], run)
    replay(
        extracts, ["inventory_transactions"], feed, partial(stream_inventory, run=run)
    )
    facts = feed.warehouse.read(FACT_INVENTORY)
    return facts.select(*STOCK_GRAIN, *STOCK_QUANTITIES, "stock_value")


def dim_product_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 product dimension from a stream of extracts."""
    extracts = Extracts(spark, source_dir)
    feed = _temporary_feed(spark)
    start_stream = partial(stream_dimension, extracts=extracts, dimension=PRODUCT)
    replay(extracts, ["products"], feed, start_stream)
    return feed.warehouse.read(PRODUCT.table).select(PRODUCT.history_columns)


def staged_orders_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join web order items to their orders as both arrive on separate streams."""
    extracts = Extracts(spark, source_dir)
    feed = _temporary_feed(spark)
    replay(extracts, ["web_orders", "web_order_items"], feed, stream_paired_items)
    return feed.warehouse.read(PAIRED_ITEMS)


def store_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain hourly sales totals per store from a stream of till sales."""
    extracts = Extracts(spark, source_dir)
    feed = _temporary_feed(spark)
    replay(extracts, ["till_sales"], feed, stream_hourly_sales)
    return feed.warehouse.read(HOURLY_SALES).drop(HOURLY_SALES.partition)


def stock_level_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain stock levels per product and store from a stream of stock movements."""
    extracts = Extracts(spark, source_dir)
    feed = _temporary_feed(spark)
    replay(extracts, ["inventory_transactions"], feed, stream_stock_levels)
    return feed.warehouse.read(STOCK_LEVELS)


def _temporary_feed(spark: SparkSession) -> Feed:
    return Feed(ScratchSpace(spark).new_path(), Warehouse.temporary(spark))
