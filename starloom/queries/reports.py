"""Reports on sales, customers, orders and staff."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import POS_CALENDAR
from starloom.model.derived import FACT_CHANNEL_SALES
from starloom.model.star import EMPLOYEE, PRODUCT, STORE
from starloom.operators.members import get_latest_state, get_valid_dimension_rows
from starloom.plans.marts import load_channel_sales
from starloom.reports import customers, orders, sales, staff, views
from starloom.reports.rollup import calendar_rollup
from starloom.reports.star import ExtractStarSchema
from starloom.sources.extracts import Extracts
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse


def sales_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the main report: order sales and profit by month, product, category, customer and store."""
    return _load_and_read_view(spark, source_dir, "order", "vw_sales_analysis")


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each till sale with its date and its product, customer and store names."""
    return _load_and_read_view(spark, source_dir, "till", "vw_daily_sales")


def inventory_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily net stock movement and its value, with product and store names."""
    return _load_and_read_view(spark, source_dir, "order", "vw_inventory_status")


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate till sales by month name and category."""
    return views.sales_by_category_month(
        ExtractStarSchema(Extracts(spark, source_dir), "till")
    )


def customer_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate till purchases and spend per customer, sorted by spend descending."""
    return views.customer_purchases(
        ExtractStarSchema(Extracts(spark, source_dir), "till")
    ).drop("origin")


def sales_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each till sale with all customer attributes."""
    return views.sales_with_customer(
        ExtractStarSchema(Extracts(spark, source_dir), "till")
    )


def sales_all_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load order, web and till sales into one fact table and compare them by month and category."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_channel_sales(warehouse, extracts)
    products = get_latest_state(extracts, PRODUCT)
    return sales.compare_channels(warehouse.read(FACT_CHANNEL_SALES), products)


def sales_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up till sales by month, quarter, year and all time, per store country and overall."""
    extracts = Extracts(spark, source_dir)
    return calendar_rollup(
        _get_till_sales_in_calendar(extracts), get_latest_state(extracts, STORE)
    )


def store_weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each store's till sales year over year by ISO week."""
    return sales.weekly_store_sales(Extracts(spark, source_dir)["till_sales"])


def category_sales_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate till sales by product category at the time of sale and by current category."""
    extracts = Extracts(spark, source_dir)
    product_rows = get_valid_dimension_rows(extracts, PRODUCT)
    return sales.restated_category_sales(
        extracts["till_sales"], product_rows, ScratchSpace(spark)
    )


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by till sales for each category and year."""
    extracts = Extracts(spark, source_dir)
    return sales.top_products(
        _get_till_sales_in_calendar(extracts), get_latest_state(extracts, PRODUCT)
    )


def customer_base_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total, new and relocated customers per country at each month end."""
    return customers.customer_base(Extracts(spark, source_dir)["customers"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and spend for till customers by first-purchase cohort."""
    return customers.cohort_retention(
        _get_till_sales_in_calendar(Extracts(spark, source_dir))
    )


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group retail and web accounts linked by shared emails or phone numbers."""
    extracts = Extracts(spark, source_dir)
    retail_rows = extracts["customers"]
    web_rows = extracts["web_customers"]
    return customers.identity_groups(retail_rows, web_rows, ScratchSpace(spark))


def order_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute time to ship and late shipment counts per store and month."""
    return orders.fulfilment_metrics(
        Extracts(spark, source_dir)["store_orders"], ScratchSpace(spark)
    )


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together and compute their lift."""
    return orders.bought_together(
        Extracts(spark, source_dir)["order_details"], ScratchSpace(spark)
    )


def employee_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each employee's top-level manager and depth, flagging broken chains and cycles."""
    employees = get_latest_state(Extracts(spark, source_dir), EMPLOYEE)
    return staff.reporting_chains(employees, ScratchSpace(spark))


def team_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up order values through the employee hierarchy."""
    extracts = Extracts(spark, source_dir)
    return staff.team_sales(
        get_latest_state(extracts, EMPLOYEE),
        extracts["store_orders"],
        extracts["order_details"],
        ScratchSpace(spark),
    )


def _load_and_read_view(
    spark: SparkSession, source_dir: str, channel: str, view: str
) -> DataFrame:
    views.publish_views(ExtractStarSchema(Extracts(spark, source_dir), channel), view)
    return spark.table(view)


def _get_till_sales_in_calendar(extracts: Extracts) -> DataFrame:
    return extracts["till_sales"].filter(POS_CALENDAR.covers("transaction_time"))
