"""Streaming aggregations: hourly sales and stock levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, datediff, struct
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import cast_to_date, hour_start, year_month
from starloom.model.derived import HOURLY_SALES, STOCK_LEVELS
from starloom.operators.merge import merge_increments
from starloom.operators.sales import sales_aggregates
from starloom.operators.stock import (
    STOCK_ITEM_KEY,
    filter_complete_movements,
    signed_quantity,
)
from starloom.plans.writes import upsert_table
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Transaction
from starloom.streaming.runner import Feed


def stream_hourly_sales(feed: Feed) -> StreamingQuery:
    """Maintain hourly till sales per store, counting late-arriving rows in their hour of sale.

    No hour is ever final, so a stateful aggregation would have unbounded state. Each micro-batch
    is merged into the stored totals instead.
    """

    def load_batch(transaction: Transaction, sales_df: DataFrame) -> None:
        with ScratchSpace(transaction.spark) as scratch:
            increments_df, metrics = scratch.save_measured(
                hourly_totals(sales_df), months=collect_set("year_month")
            )
            existing_df = transaction.read(HOURLY_SALES, metrics["months"])
            merged_df = merge_increments(existing_df, increments_df, HOURLY_SALES.key)
            transaction.overwrite(HOURLY_SALES, merged_df, metrics["months"])

    return feed.start(HOURLY_SALES.name, feed.read("till_sales"), load_batch)


def hourly_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate by store and hour. A line is late if it arrived over a day after the sale date."""
    is_late = datediff("extract_date", cast_to_date("transaction_time")) > 1
    return (
        sales_df.groupBy("store_id", hour_start("transaction_time").alias("hour_start"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_late).alias("late_lines"),
            *sales_aggregates(),
        )
        .withColumn("year_month", year_month("hour_start"))
    )


def stream_stock_levels(feed: Feed) -> StreamingQuery:
    """Maintain the stock level and latest movement for each product and store.

    The streaming state is one row per product and store, and each micro-batch emits the updated
    rows. Only the affected stores are rewritten.
    """
    latest_movement = F.max(struct("transaction_date", "transaction_id"))
    stock_level = F.sum(signed_quantity())
    stock_levels_df = (
        filter_complete_movements(
            feed.read("inventory_transactions", feed.stateful_session())
        )
        .groupBy(*STOCK_ITEM_KEY)
        .agg(
            stock_level.alias("stock_level"),
            count("*").alias("movements"),
            (stock_level <= 0).alias("out_of_stock"),
            latest_movement.transaction_date.alias("last_movement"),
            latest_movement.transaction_id.alias("last_transaction_id"),
        )
    )

    def load_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        with ScratchSpace(transaction.spark) as scratch:
            upsert_table(transaction, STOCK_LEVELS, scratch.save(updates_df))

    return feed.start(
        STOCK_LEVELS.name, stock_levels_df, load_batch, output_mode="update"
    )
