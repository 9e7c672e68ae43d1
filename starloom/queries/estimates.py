"""Approximate aggregations, forecasts and ML scoring queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import ORDER_CALENDAR, POS_CALENDAR, Period
from starloom.learning.demand import daily_demand, forecast_demand
from starloom.learning.late_shipment import predict_late_shipments
from starloom.learning.repeat_purchase import predict_repeat_purchases
from starloom.learning.segments import segment_customers
from starloom.maintenance.statistics import ESTIMATED_STATISTICS, estimate_statistics
from starloom.plans.writes import replace_table
from starloom.reports import estimates
from starloom.sources.extracts import Extracts
from starloom.sources.rows import union_with_table_name, union_all
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

# Models are trained on these years and evaluated on the following year.
TRAINING_YEARS = Period.years(2020, 2024)
HELD_OUT_YEAR = Period.years(2025, 2025)

KEY_COLUMNS = {
    "order_details": ["product_id"],
    "store_orders": ["customer_id", "employee_id", "store_id"],
    "till_sales": ["product_id", "customer_id", "store_id"],
}


def table_statistics_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the columns of the largest source tables, using approximate distinct counts."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    tables = ("order_details", "store_orders", "inventory_transactions")
    profiles = {name: estimate_statistics(extracts[name]) for name in tables}
    replace_table(warehouse, ESTIMATED_STATISTICS, union_with_table_name(profiles))
    return warehouse.read(ESTIMATED_STATISTICS)


def sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantiles of POS sales amounts per store and overall."""
    return estimates.amount_quantiles(Extracts(spark, source_dir)["till_sales"])


def frequent_keys_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most frequent fact key values, such as best sellers and catch-all accounts."""
    extracts = Extracts(spark, source_dir)
    return union_with_table_name(
        {
            name: estimates.frequent_keys(extracts[name], keys)
            for name, keys in KEY_COLUMNS.items()
        }
    )


def distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, with chain rollups from stored sketches."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    orders = extracts["store_orders"].withColumnRenamed(
        "order_date", "transaction_time"
    )
    purchases = union_all(
        df.select("store_id", "customer_id", "transaction_time")
        for df in (orders, extracts["till_sales"])
    )
    sketches = estimates.buyer_sketches(
        purchases.filter(ORDER_CALENDAR.covers("transaction_time"))
    )
    replace_table(warehouse, estimates.BUYER_SKETCHES, sketches)
    return estimates.distinct_buyers(warehouse.read(estimates.BUYER_SKETCHES))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast daily demand per store for the held-out year, alongside a baseline and actuals."""
    extracts = Extracts(spark, source_dir)
    demand = daily_demand(extracts["store_orders"], extracts["order_details"])
    return forecast_demand(demand, TRAINING_YEARS, ScratchSpace(spark))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group POS customers into five segments by recency, frequency and monetary value (RFM)."""
    in_calendar = POS_CALENDAR.covers("transaction_time")
    sales = Extracts(spark, source_dir)["till_sales"].filter(in_calendar)
    return segment_customers(
        sales, POS_CALENDAR.last + timedelta(days=1), ScratchSpace(spark)
    )


def repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again in the held-out year."""
    period = Period(TRAINING_YEARS.first, HELD_OUT_YEAR.last)
    orders = Extracts(spark, source_dir)["store_orders"].filter(
        period.covers("order_date")
    )
    return predict_repeat_purchases(orders, HELD_OUT_YEAR.first.year)


def late_shipment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each order in the held-out year ships after its due date."""
    orders = Extracts(spark, source_dir)["store_orders"]
    return predict_late_shipments(
        orders.filter(TRAINING_YEARS.covers("order_date")),
        orders.filter(HELD_OUT_YEAR.covers("order_date")),
        ScratchSpace(spark),
    )
