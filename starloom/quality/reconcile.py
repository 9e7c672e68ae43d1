"""Reconciliation between datasets that record the same business activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.functions.dates import cast_to_date
from starloom.functions.money import gross_amount
from starloom.functions.rules import all_of
from starloom.model.table import GROSS_TOTAL
from starloom.operators.joins import found_in, lookup
from starloom.operators.sales import deduplicate_lines
from starloom.operators.stock import STOCK_ITEM_KEY


def compare_source_to_fact(
    orders: DataFrame, details: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare row count, quantity and gross amount between source lines and facts per order day.

    Lines without a matching order are grouped under a null day.
    """
    metric_types = {"rows": "bigint", "quantity": "bigint", "gross": GROSS_TOTAL}

    def aggregate_by_day(lines: DataFrame, date_column: str, side: str) -> DataFrame:
        return lines.groupBy(cast_to_date(date_column).alias("order_day")).agg(
            count("*").alias(f"{side}_rows"),
            F.sum("quantity").alias(f"{side}_quantity"),
            F.sum(gross_amount()).alias(f"{side}_gross"),
        )

    lines = deduplicate_lines(details, "unit_price", "quantity")
    lines_with_date = lookup(lines, orders.select("order_id", "order_date"), "order_id")
    totals = [
        coalesce(F.sum(f"{side}_{metric}"), lit(0))
        .cast(data_type)
        .alias(f"{side}_{metric}")
        for side in ("source", "fact")
        for metric, data_type in metric_types.items()
    ]
    return (
        aggregate_by_day(lines_with_date, "order_date", "source")
        .unionByName(
            aggregate_by_day(facts, "transaction_time", "fact"),
            allowMissingColumns=True,
        )
        .groupBy("order_day")
        .agg(*totals)
        .withColumn(
            "gross_difference", expr("source_gross - fact_gross").cast(GROSS_TOTAL)
        )
        .withColumn(
            "matches",
            all_of(expr(f"source_{metric} = fact_{metric}") for metric in metric_types),
        )
    )


def compare_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find web orders whose total does not match the sum of their items, and orphaned items."""
    item_totals = (
        items.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count(gross_amount()).alias("complete_items"),
            F.sum(gross_amount()).alias("items_total"),
        )
    )
    difference = (col("total_amount") - col("items_total")).cast(GROSS_TOTAL)
    problem = (
        when(isnull("has_order"), "no_order")
        .when(isnull("item_count"), "no_items")
        .when(
            isnull("total_amount") | expr("complete_items < item_count"), "incomplete"
        )
        .when(difference != 0, "differs")
    )
    return (
        orders.select("order_id", "total_amount", lit(True).alias("has_order"))
        .join(item_totals, "order_id", "full")
        .select(
            "order_id",
            "total_amount",
            coalesce("item_count", lit(0)).alias("item_count"),
            "items_total",
            difference.alias("difference"),
            problem.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def compare_stock_to_orders(
    orders: DataFrame, details: DataFrame, movements: DataFrame
) -> DataFrame:
    """Find mismatches between ordered quantities and quantities issued from stock.

    Stores track inventory for only some products, so lines for untracked products are excluded.
    """
    grain = ["order_id", *STOCK_ITEM_KEY]
    issued = (
        movements.withColumnRenamed("reference_id", "order_id")
        .filter((col("transaction_type") == "OUT") & all_of(map(isnotnull, grain)))
        .groupBy(*grain)
        .agg(F.sum("quantity").alias("issued_quantity"))
    )
    lines = deduplicate_lines(details.filter("quantity > 0"), "quantity")
    lines_with_store = lookup(
        lines, orders.select("order_id", "store_id"), "order_id", "inner"
    )
    ordered = found_in(lines_with_store, movements, STOCK_ITEM_KEY).select(
        *grain, col("quantity").cast("bigint").alias("ordered_quantity")
    )
    problem = (
        when(isnull("issued_quantity"), "not_issued")
        .when(isnull("ordered_quantity"), "not_ordered")
        .when(expr("ordered_quantity <> issued_quantity"), "quantity_differs")
    )
    comparison = ordered.join(issued, grain, "full").withColumn("problem", problem)
    return comparison.filter(isnotnull("problem"))
