"""Exact money arithmetic. Amounts stay decimal throughout and are rounded once, when stored."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from starloom.model.table import GROSS, MONEY


@dataclass(frozen=True)
class Rates:
    """Flat rates used in place of actual cost data.

    Order cost is a fraction of the gross amount, while profit is a fraction of discounted sales,
    so profit does not equal sales minus cost for discounted orders.
    """

    order_cost: Decimal = Decimal("0.7")
    order_margin: Decimal = Decimal("0.3")
    web_margin: Decimal = Decimal("0.2")


STANDARD_RATES = Rates()


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. Return null if the result overflows the money type."""
    return amount.try_cast(MONEY)


def gross_amount() -> Column:
    """Return `unit_price * quantity` in a type wide enough for any price and quantity."""
    return (col("unit_price") * col("quantity")).cast(GROSS)


def order_amounts(rates: Rates = STANDARD_RATES) -> dict[str, Column]:
    """Return the amount columns for an order line. `discount` is a fraction of the gross amount."""
    gross = gross_amount()
    discount = col("discount")
    sales = gross * (1 - discount)
    return {
        "discount_amount": to_money(gross * discount),
        "sales_amount": to_money(sales),
        "cost_amount": to_money(gross * lit(rates.order_cost)),
        "profit_amount": to_money(sales * lit(rates.order_margin)),
    }


def web_amounts(rates: Rates = STANDARD_RATES) -> dict[str, Column]:
    """Return the amount columns for a web item. The discount is always zero."""
    sales = to_money(gross_amount())
    profit = to_money(sales * lit(rates.web_margin))
    return {
        "discount_amount": lit(0).cast(MONEY),
        "sales_amount": sales,
        "cost_amount": to_money(sales - profit),
        "profit_amount": profit,
    }


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
