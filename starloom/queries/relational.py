"""Short examples of the filters, joins, aggregations and sorts used by the load pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    isnull,
    lit,
)

from starloom.functions.dates import ORDER_CALENDAR, Period, cast_to_date, is_weekend
from starloom.functions.money import gross_amount
from starloom.functions.text import full_name
from starloom.model.star import CUSTOMER, EMPLOYEE, PRODUCT, STORE
from starloom.model.table import GROSS_TOTAL
from starloom.operators.calendar import build_calendar
from starloom.operators.joins import found_in, lookup, anti_join
from starloom.operators.members import (
    join_dimensions,
    get_latest_state,
    members_from_warehouse,
)
from starloom.operators.sales import sales_aggregates
from starloom.operators.stock import quantity_for_type, signed_quantity
from starloom.plans.dimensions import load_extracts
from starloom.queries.schedule import FIRST_RUN_DAY, LAST_RUN_DAY
from starloom.reports.star import ExtractStarSchema
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse


def project_computed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select web order items with a computed gross amount and a constant channel."""
    return Extracts(spark, source_dir)["web_order_items"].select(
        "order_id",
        "product_id",
        gross_amount().alias("gross_amount"),
        lit("web").alias("channel"),
    )


def project_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join web order items to their orders, selecting all item columns and the order date."""
    extracts = Extracts(spark, source_dir)
    order_dates = extracts["web_orders"].select("order_id", "order_date")
    joined = lookup(
        extracts["web_order_items"].alias("item"), order_dates, "order_id", "inner"
    )
    return joined.select("item.*", "order_date")


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inbound inventory transactions."""
    return Extracts(spark, source_dir)["inventory_transactions"].filter(
        "transaction_type = 'IN'"
    )


def filter_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return web orders placed between the first and last run dates, inclusive."""
    run_period = Period(FIRST_RUN_DAY, LAST_RUN_DAY)
    return Extracts(spark, source_dir)["web_orders"].filter(
        run_period.covers("order_date")
    )


def filter_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers whose email or phone changed between non-null values since the first run.

    A plain inequality misses changes to or from null, so history tracking uses null-safe comparison.
    """
    extracts = Extracts(spark, source_dir)
    previous = get_latest_state(extracts.up_to(FIRST_RUN_DAY), CUSTOMER).selectExpr(
        "customer_id", "email AS old_email", "phone AS old_phone"
    )
    current = get_latest_state(extracts, CUSTOMER).select(
        "customer_id", "email", "phone"
    )
    return current.join(previous, "customer_id").filter(
        "email <> old_email OR phone <> old_phone"
    )


def filter_is_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store orders that have not shipped."""
    orders = Extracts(spark, source_dir)["store_orders"]
    return orders.filter(isnull("shipped_date")).select(
        "order_id", "order_date", "status"
    )


def filter_in_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store orders placed on a Saturday or Sunday."""
    orders = Extracts(spark, source_dir)["store_orders"]
    return orders.filter(is_weekend("order_date")).select("order_id", "order_date")


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the signed quantity of each stock movement."""
    movements = Extracts(spark, source_dir)["inventory_transactions"]
    return movements.select("transaction_id", signed_quantity().alias("stock_change"))


def cte(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the receipt count and largest receipt total per store using a SQL CTE."""
    return spark.sql(
        """
        WITH receipts AS (
            SELECT store_id, transaction_id, sum(sales_amount) AS total FROM {sales} GROUP BY ALL
        )
        SELECT store_id, count(*) AS receipts, max(total) AS largest FROM receipts GROUP BY ALL
        """,
        sales=Extracts(spark, source_dir)["till_sales"],
    )


def scalar_subquery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return web orders placed on or after the date of the latest till sale."""
    extracts = Extracts(spark, source_dir)
    max_sale_date = extracts["till_sales"].agg(F.max(cast_to_date("transaction_time")))
    return extracts["web_orders"].filter(col("order_date") >= max_sale_date.scalar())


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join extracted order lines to their headers to add the order date and store."""
    extracts = Extracts(spark, source_dir)
    headers = extracts["store_orders"].select("order_id", "order_date", "store_id")
    return lookup(extracts["order_details"], headers, "order_id", "inner")


def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order sales by product category, customer country, employee title and store name."""
    sales = ExtractStarSchema(Extracts(spark, source_dir)).sales(
        PRODUCT, CUSTOMER, EMPLOYEE, STORE
    )
    group_columns = (
        "product.category_name",
        "customer.country",
        "employee.title",
        "store.store_name",
    )
    return sales.groupBy(*group_columns).agg(*sales_aggregates())


def join_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each store order to its customer's current dimension version, if any."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_extracts(warehouse, extracts, [CUSTOMER])
    orders = join_dimensions(
        extracts["store_orders"], members_from_warehouse(warehouse), CUSTOMER
    )
    return orders.select(
        "order_id", "customer_id", "customer.version", "customer.effective_date"
    )


def join_on_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join store orders to the date dimension on the order timestamp cast to a date."""
    orders = Extracts(spark, source_dir)["store_orders"]
    calendar = build_calendar(spark, ORDER_CALENDAR)
    joined = orders.join(calendar, cast_to_date("order_date") == col("full_date"))
    return joined.select("order_id", "date_key", "quarter", "is_weekend")


def join_left_outer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join product rows to categories, leaving the category name null when unmatched."""
    extracts = Extracts(spark, source_dir)
    joined = lookup(extracts["products"], extracts["categories"], "category_id")
    return joined.select("product_id", "extract_date", "category_id", "category_name")


def join_anti(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store orders that have no order lines."""
    extracts = Extracts(spark, source_dir)
    return anti_join(extracts["store_orders"], extracts["order_details"], "order_id")


def join_semi_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store orders referenced by at least one stock movement."""
    extracts = Extracts(spark, source_dir)
    movements = extracts["inventory_transactions"]
    return found_in(extracts["store_orders"], movements, {"order_id": "reference_id"})


def join_semi_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all rows for employees who have ever had a direct report."""
    employees = Extracts(spark, source_dir)["employees"]
    return found_in(employees, employees, {"employee_id": "reports_to"})


def agg_grouped_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum till quantity, sales and profit per store and product."""
    sales = Extracts(spark, source_dir)["till_sales"]
    return sales.groupBy("store_id", "product_id").agg(*sales_aggregates())


def agg_conditional_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum net, received and sold quantities per product in a single pass."""
    movements = Extracts(spark, source_dir)["inventory_transactions"]
    return movements.groupBy("product_id").agg(
        F.sum(signed_quantity()).alias("net"),
        F.sum(quantity_for_type("IN")).alias("received"),
        F.sum(quantity_for_type("OUT")).alias("sold"),
    )


def agg_count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distinct receipt count and total spend per till customer."""
    sales = Extracts(spark, source_dir)["till_sales"]
    return sales.groupBy("customer_id").agg(
        count_distinct("transaction_id").alias("receipts"),
        F.sum("sales_amount").alias("total_spent"),
    )


def agg_global_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with the latest till sale timestamp, which is null if there are no sales."""
    sales = Extracts(spark, source_dir)["till_sales"]
    return sales.agg(F.max("transaction_time").alias("last_sale"))


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return web customer rows with exact duplicates removed."""
    return Extracts(spark, source_dir)["web_customers"].distinct()


def agg_group_by_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers by full name."""
    customers = get_latest_state(Extracts(spark, source_dir), CUSTOMER)
    customer_name = full_name("first_name", "last_name").alias("customer_name")
    return customers.groupBy(customer_name).agg(count("*").alias("namesakes"))


def agg_then_compute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's net stock across all stores and its value at the current price."""
    extracts = Extracts(spark, source_dir)
    movements = extracts["inventory_transactions"]
    net_stock = movements.groupBy("product_id").agg(
        F.sum(signed_quantity()).alias("net")
    )
    stock_value = (
        (col("net") * col("unit_price")).cast(GROSS_TOTAL).alias("stock_value")
    )
    joined = net_stock.join(get_latest_state(extracts, PRODUCT), "product_id")
    return joined.select("product_id", "net", stock_value)


def sort_multi_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort customers by country and city, nulls last."""
    customers = get_latest_state(Extracts(spark, source_dir), CUSTOMER)
    return customers.select("country", "city", "customer_id").orderBy(
        asc_nulls_last("country"), asc_nulls_last("city"), "customer_id"
    )


def sort_desc_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort web customers by total amount charged, descending with nulls first."""
    orders = Extracts(spark, source_dir)["web_orders"]
    totals = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_charged")
    )
    return totals.orderBy(
        desc_nulls_first("total_charged"), asc_nulls_last("customer_id")
    )
