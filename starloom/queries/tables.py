"""Short examples of creating, loading, truncating and updating tables, and registering views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from starloom.model.derived import STG_ORDERS
from starloom.model.source import EMPLOYEES, ORDER_DETAILS, STORE_ORDERS
from starloom.model.table import Table, text
from starloom.operators.history import get_latest_rows
from starloom.operators.joins import lookup
from starloom.operators.merge import update_from
from starloom.plans.writes import append_checked, append_positional, replace_table
from starloom.queries.schedule import FIRST_RUN_DAY, LAST_RUN_CLOCK
from starloom.reports.star import ExtractStarSchema
from starloom.reports.views import publish_views
from starloom.sources.extracts import Extracts
from starloom.sources.rows import conform_to_schema, create_literal_df
from starloom.sources.warehouse import Warehouse

ORDER_STAGES = Table("order_stages", (text("status"), text("stage")), key=("status",))

# Maps each order system status to its revenue stage.
STAGE_BY_STATUS = {
    "Pending": "open",
    "Shipped": "open",
    "Delivered": "won",
    "Returned": "lost",
    "Cancelled": "lost",
}


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read store orders with their declared schema."""
    return Extracts(spark, source_dir)["store_orders"]


def typed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create an empty employee table, append the latest row per employee and read it back."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as transaction:
        transaction.create(EMPLOYEES)
        transaction.append(
            EMPLOYEES, get_latest_rows(extracts["employees"], "employee_id")
        )
    return warehouse.read(EMPLOYEES)


def inline_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by store and stage using an inline lookup. Unmapped statuses get a null stage."""
    stages = create_literal_df(spark, ORDER_STAGES, list(STAGE_BY_STATUS.items()))
    orders_with_stage = lookup(
        Extracts(spark, source_dir)["store_orders"], stages, "status"
    )
    return orders_with_stage.groupBy("store_id", "stage").agg(
        count("*").alias("order_count")
    )


def append_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append web items with all required fields to the order line table, defaulting discount to 0."""
    warehouse = Warehouse.temporary(spark)
    append_checked(
        warehouse, ORDER_DETAILS, Extracts(spark, source_dir)["web_order_items"]
    )
    return warehouse.read(ORDER_DETAILS)


def append_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append web orders to the staging table, matching columns by position rather than name."""
    orders = Extracts(spark, source_dir)["web_orders"]
    warehouse = Warehouse.temporary(spark)
    headerless = orders.toDF(
        *(f"_c{position}" for position in range(len(orders.columns)))
    )
    append_positional(warehouse, STG_ORDERS, headerless)
    return warehouse.read(STG_ORDERS)


def truncate_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the first run's web orders, then truncate the table and load the second run's."""
    orders = Extracts(spark, source_dir)["web_orders"]
    warehouse = Warehouse.temporary(spark)
    in_first_run = col("extract_date") <= lit(FIRST_RUN_DAY)
    replace_table(warehouse, STG_ORDERS, orders.filter(in_first_run))
    with warehouse.transaction() as transaction:
        transaction.truncate(STG_ORDERS)
        transaction.append(STG_ORDERS, orders.filter(~in_first_run))
    return warehouse.read(STG_ORDERS)


def update_from_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill null unit prices on web order items with the product's latest list price."""
    extracts = Extracts(spark, source_dir)
    products = get_latest_rows(extracts["products"], "product_id")
    prices = products.selectExpr("product_id", "unit_price AS list_price")
    assignments = {"unit_price": coalesce("unit_price", "list_price")}
    return update_from(extracts["web_order_items"], prices, "product_id", assignments)


def update_where_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set the status to 'Returned' on store orders that have a line with a negative quantity."""
    extracts = Extracts(spark, source_dir)
    returns = (
        extracts["order_details"].filter("quantity < 0").select("order_id").distinct()
    )
    return update_from(
        extracts["store_orders"], returns, "order_id", {"status": lit("Returned")}
    )


def named_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the daily sales view and query it with SQL for till sales per store name."""
    publish_views(
        ExtractStarSchema(Extracts(spark, source_dir), "till"), "vw_daily_sales"
    )
    return spark.sql(
        "SELECT store_name, sum(sales_amount) AS total_sales FROM vw_daily_sales GROUP BY ALL"
    )


def column_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform web orders to the store order schema, with a default status and creation timestamp."""
    return conform_to_schema(
        Extracts(spark, source_dir)["web_orders"], STORE_ORDERS, LAST_RUN_CLOCK
    )
