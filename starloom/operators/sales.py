"""Conform sales lines from the three channels to a common schema and resolve their dimension keys.

The `conform_` functions add the channel, time and amounts. The `resolve_` functions also add the
dimension keys and validation results. None of them drops a line, so a load can account for each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from starloom.functions.dates import (
    ORDER_CALENDAR,
    POS_CALENDAR,
    Period,
    date_key,
    year_month,
)
from starloom.functions.money import (
    STANDARD_RATES,
    Rates,
    gross_amount,
    order_amounts,
    to_money,
    web_amounts,
)
from starloom.functions.rules import any_of, verdict
from starloom.model.star import CUSTOMER, EMPLOYEE, PRODUCT, STORE, WEB_CUSTOMER
from starloom.model.table import TIME, Dimension
from starloom.operators.joins import lookup
from starloom.operators.members import MemberProvider, join_dimensions


def deduplicate_lines(details: DataFrame, *columns: str) -> DataFrame:
    """Select the order line key and the given columns, dropping redelivered duplicates."""
    return details.select("order_id", "product_id", *columns).distinct()


def sales_aggregates() -> list[Column]:
    """Return the quantity, sales and profit sums used by most sales summaries."""
    return [
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("profit_amount").alias("total_profit"),
    ]


def conform_orders(
    orders: DataFrame, lines: DataFrame, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Left join already deduplicated order lines to their headers and add derived columns."""
    return complete_orders(_join_order_header(lines, orders), rates)


def complete_orders(lines: DataFrame, rates: Rates = STANDARD_RATES) -> DataFrame:
    """Add the columns derived from an order line's time, price, quantity and discount."""
    return _add_channel_and_date_keys(lines.withColumns(order_amounts(rates)), "order")


def drop_derived_order_columns(sales: DataFrame) -> DataFrame:
    """Drop columns that `complete_orders` can recompute after a shuffle, except `year_month`."""
    return sales.drop(*order_amounts(), "channel", "date_key")


def conform_web(
    orders: DataFrame, items: DataFrame, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Left join web items to their order headers and add derived columns. Duplicates are kept."""
    return _add_channel_and_date_keys(
        _join_order_header(items, orders).withColumns(web_amounts(rates)), "web"
    )


def conform_till(sales: DataFrame) -> DataFrame:
    """Conform point-of-sale (POS) sales, preserving the amounts as posted."""
    cost = to_money(col("sales_amount") - col("profit_amount"))
    return _add_channel_and_date_keys(sales.withColumn("cost_amount", cost), "till")


def resolve_orders(
    orders: DataFrame,
    details: DataFrame,
    members: MemberProvider,
    calendar: Period = ORDER_CALENDAR,
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Resolve and validate distinct order lines. Each requires its order, all keys and amounts."""
    # Three of the four keys are looked up once per order rather than once per line.
    headers_df = join_dimensions(orders, members, CUSTOMER, EMPLOYEE, STORE)
    sales_df = conform_orders(
        headers_df, join_dimensions(details.distinct(), members, PRODUCT), rates
    )
    discounted_cols = ("discount_amount", "sales_amount", "profit_amount")
    rules = {
        "order": col("has_order").isNull(),
        "date": ~calendar.covers("transaction_time"),
        **_missing_key_conditions(CUSTOMER, EMPLOYEE, STORE, PRODUCT),
        "discount": col("discount").isNull(),
        "overflow": col("cost_amount").isNull()
        | (
            col("discount").isNotNull()
            & any_of(isnull(name) for name in discounted_cols)
        ),
    }
    rule_dependencies = dict.fromkeys(
        ("date", "customer", "employee", "store"), "order"
    )
    return sales_df.withColumns(verdict(rules, implied_by=rule_dependencies))


def resolve_web(
    orders: DataFrame,
    items: DataFrame,
    members: MemberProvider,
    calendar: Period = ORDER_CALENDAR,
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Resolve and validate web items.

    Each requires its order, a customer, a product and an amount, but no store.
    """
    headers_df = join_dimensions(orders, members, WEB_CUSTOMER)
    sales_df = conform_web(headers_df, join_dimensions(items, members, PRODUCT), rates)
    rules = {
        "order": col("has_order").isNull(),
        "date": ~calendar.covers("transaction_time"),
        **_missing_key_conditions(WEB_CUSTOMER, PRODUCT),
        "amount": gross_amount().isNull(),
        "overflow": gross_amount().isNotNull() & col("sales_amount").isNull(),
    }
    return sales_df.withColumns(
        verdict(rules, implied_by={"date": "order", "customer": "order"})
    )


def resolve_till(
    sales: DataFrame, members: MemberProvider, calendar: Period = POS_CALENDAR
) -> DataFrame:
    """Resolve and validate POS sales. A null id gives a null key; an unknown id rejects the row."""
    dimensions = (PRODUCT, CUSTOMER, STORE)
    rules = {"date": ~calendar.covers("transaction_time")} | {
        dimension.role: col(dimension.id).isNotNull() & col(dimension.key).isNull()
        for dimension in dimensions
    }
    return join_dimensions(conform_till(sales), members, *dimensions).withColumns(
        verdict(rules)
    )


def _join_order_header(lines: DataFrame, orders: DataFrame) -> DataFrame:
    headers_df = orders.drop("extract_date").withColumns(
        {"has_order": lit(True), "transaction_time": col("order_date").cast(TIME)}
    )
    return lookup(lines, headers_df, "order_id")


def _add_channel_and_date_keys(sales: DataFrame, channel: str) -> DataFrame:
    sale_date = col("transaction_time").cast("date")
    return sales.withColumns(
        {
            "channel": lit(channel),
            "date_key": date_key(sale_date),
            "year_month": year_month(sale_date),
        }
    )


def _missing_key_conditions(*dimensions: Dimension) -> dict[str, Column]:
    return {dimension.role: col(dimension.key).isNull() for dimension in dimensions}
