"""Aggregate stock movements into daily totals, stock levels and open purchase orders.

Movements are pre-aggregated by day before any join or window. This leaves at most one row per
product, store and day, regardless of the number of movements.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnotnull, lit, struct, when

from starloom.functions.dates import (
    ORDER_CALENDAR,
    Period,
    date_key,
    cast_to_date,
    year_month,
)
from starloom.functions.money import to_money
from starloom.functions.rules import verdict
from starloom.model.star import PRODUCT, STORE
from starloom.operators.members import MemberProvider, join_dimensions

# Composite key identifying a product in a store.
STOCK_ITEM_KEY = ("product_id", "store_id")


def stock_item_window(order_by: str = "full_date") -> WindowSpec:
    return Window.partitionBy(*STOCK_ITEM_KEY).orderBy(order_by)


def quantity_for_type(transaction_type: str) -> Column:
    """Return a movement's quantity if its type exactly matches `transaction_type`, otherwise 0."""
    matches_type = col("transaction_type") == transaction_type
    return when(matches_type, col("quantity").cast("bigint")).otherwise(0)


def signed_quantity() -> Column:
    """Return the quantity for `IN` movements and the negated quantity for all other types."""
    quantity = col("quantity").cast("bigint")
    return when(col("transaction_type") == "IN", quantity).otherwise(-quantity)


def filter_complete_movements(movements: DataFrame) -> DataFrame:
    """Keep movements with a non-null product, store and transaction date."""
    return movements.filter(
        isnotnull("product_id") & isnotnull("store_id") & isnotnull("transaction_date")
    )


def aggregate_daily_movements(movements: DataFrame) -> DataFrame:
    """Sum quantities by day, product and store. `quantity_on_hand` is a net change, not a level."""
    return movements.groupBy(
        cast_to_date("transaction_date").alias("full_date"), *STOCK_ITEM_KEY
    ).agg(
        F.sum(signed_quantity()).alias("quantity_on_hand"),
        F.sum(quantity_for_type("IN")).alias("quantity_received"),
        F.sum(quantity_for_type("OUT")).alias("quantity_sold"),
    )


def resolve_stock(
    daily_totals: DataFrame, members: MemberProvider, calendar: Period = ORDER_CALENDAR
) -> DataFrame:
    """Add dimension keys and validation results to daily totals.

    If the `stock_value` column is missing, it is computed from the current unit price.
    """
    stock_df = join_dimensions(daily_totals, members, PRODUCT, STORE)
    if "stock_value" not in daily_totals.columns:
        stock_df = stock_df.withColumn(
            "stock_value", expr("quantity_on_hand * product.unit_price")
        )
    return validate_stock(stock_df, calendar)


def validate_stock(df: DataFrame, calendar: Period) -> DataFrame:
    """Add date keys and validation results to rows that have dimension keys and `stock_value`."""
    stock_df = df.withColumns(
        {
            "date_key": date_key(col("full_date")),
            "year_month": year_month("full_date"),
            "stock_value": to_money(col("stock_value")),
        }
    )
    rules = {
        "date": ~calendar.covers("full_date"),
        "product": col("product_key").isNull(),
        "store": col("store_key").isNull(),
        "overflow": col("product_key").isNotNull() & col("stock_value").isNull(),
    }
    return stock_df.withColumns(verdict(rules))


def running_balance(movements: DataFrame) -> DataFrame:
    """Compute opening and closing stock balances for each day with a movement, starting from 0."""
    closing_balance = F.sum("net_quantity").over(stock_item_window())
    return (
        aggregate_daily_movements(filter_complete_movements(movements))
        .withColumnRenamed("quantity_on_hand", "net_quantity")
        .withColumn("closing_balance", closing_balance)
        .select(
            *STOCK_ITEM_KEY,
            "full_date",
            (col("closing_balance") - col("net_quantity")).alias("opening_balance"),
            "net_quantity",
            "closing_balance",
        )
    )


def on_order(movements: DataFrame) -> DataFrame:
    """Compute open purchase orders (booked but not yet received) for each day with a movement.

    Each order emits +1 on its booking date and -1 on its receipt date, so a running sum replaces a
    range join between dates and orders.
    """
    booking_date = cast_to_date("created_at")
    movement_date = cast_to_date("transaction_date")
    was_open = (
        (col("transaction_type") == "IN")
        & booking_date.isNotNull()
        & (movement_date.isNull() | (booking_date < movement_date))
    ).cast("bigint")

    def build_event(event_date: Column, delta: Column, is_movement: bool) -> Column:
        return struct(
            event_date.alias("full_date"),
            delta.alias("orders"),
            lit(is_movement).alias("moved"),
        )

    events = array(
        build_event(when(was_open == 1, booking_date), was_open, is_movement=False),
        build_event(movement_date, -was_open, is_movement=True),
    )
    daily_df = (
        movements.filter(isnotnull("product_id") & isnotnull("store_id"))
        .select(*STOCK_ITEM_KEY, "quantity", inline(events))
        .filter(isnotnull("full_date"))
        .groupBy(*STOCK_ITEM_KEY, "full_date")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(col("orders") * col("quantity")).alias("quantity"),
            F.max("moved").alias("moved"),
        )
    )
    cumulative_df = daily_df.withColumns(
        {
            "open_orders": F.sum("orders").over(stock_item_window()),
            "quantity_on_order": F.sum("quantity").over(stock_item_window()),
        }
    )
    return cumulative_df.filter("moved").select(
        *STOCK_ITEM_KEY, "full_date", "open_orders", "quantity_on_order"
    )
