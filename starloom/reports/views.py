"""Standard views and reports over the star schema."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from starloom.functions.text import full_name
from starloom.model.star import CUSTOMER, PRODUCT, STAR_TABLES, STORE
from starloom.operators.joins import lookup
from starloom.operators.merge import roll_up
from starloom.reports.star import StarSchema, WarehouseStarSchema, join_date_dimension
from starloom.sources.warehouse import Warehouse

_PRODUCT_NAME = PRODUCT.showing("product_name")
_CUSTOMER_NAME = CUSTOMER.showing("first_name", "last_name")
_STORE_NAME = STORE.showing("store_name")


def sales_analysis(star: StarSchema) -> DataFrame:
    """Aggregate quantity, sales and profit by month and by product, customer and store name.

    Rows are grouped by label rather than key, so members with the same label are combined.
    """
    product = PRODUCT.showing("product_name", "category_name")
    labels = {
        product: [col("product.product_name"), col("product.category_name")],
        _CUSTOMER_NAME: [_customer_name()],
        _STORE_NAME: [col("store.store_name")],
    }
    return star.totals_by_label(labels, "year", "month_name")


def daily_sales(star: StarSchema) -> DataFrame:
    """Return unaggregated sales facts with their date and product, customer and store names."""
    return join_date_dimension(
        star, star.sales(_PRODUCT_NAME, _CUSTOMER_NAME, _STORE_NAME), "full_date"
    ).select(
        "full_date",
        "product.product_name",
        _customer_name(),
        "store.store_name",
        "quantity",
        "sales_amount",
        "profit_amount",
    )


def inventory_status(star: StarSchema) -> DataFrame:
    """Return inventory facts for all days, with their date and product and store names."""
    return join_date_dimension(
        star, star.stock(_PRODUCT_NAME, _STORE_NAME), "full_date"
    ).select(
        "full_date",
        "product.product_name",
        "store.store_name",
        "quantity_on_hand",
        "stock_value",
    )


def sales_by_category_month(star: StarSchema) -> DataFrame:
    """Aggregate sales by month name and category across years, sorted alphabetically by both."""
    month = (col("year_month") % 100).alias("month")
    totals = star.sales_per(PRODUCT.showing("category_name"), month)
    month_names = star.calendar().select("month", "month_name").distinct()
    enriched = lookup(totals, month_names, "month", "inner").selectExpr(
        "month_name", "product.category_name AS category", "total_sales"
    )
    return roll_up(enriched, ["month_name", "category"]).orderBy(
        "month_name", "category"
    )


def sales_by_load_run(star: WarehouseStarSchema) -> DataFrame:
    """Aggregate sales by load run, year, and the category and country assigned at load time.

    The year is derived from `year_month`, which is much cheaper to shuffle than the sale timestamp.
    """
    sales = star.sales(PRODUCT.showing("category_name"), CUSTOMER.showing("country"))
    year = expr("int(year_month div 100) AS year")
    return sales.groupBy(
        "load_run", year, "product.category_name", "customer.country"
    ).agg(
        count("*").alias("fact_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
    )


def customer_purchases(star: StarSchema) -> DataFrame:
    """Return the sales fact count and spend per customer across versions, highest spend first."""
    per_version = star.sales_per(CUSTOMER.showing("origin")).selectExpr(
        "customer.origin",
        "customer.customer_id",
        "line_count AS number_of_purchases",
        "total_sales AS total_spent",
    )
    natural_key = ["origin", "customer_id"]
    return roll_up(per_version, natural_key).orderBy(desc("total_spent"), *natural_key)


def sales_with_customer(star: StarSchema) -> DataFrame:
    """Enrich sales with customer attributes, dropping sales that have no customer."""
    sale_columns = (
        "transaction_id",
        "transaction_time",
        "product_id",
        "store_id",
        "quantity",
    )
    amount_columns = ("unit_price", "discount_amount", "sales_amount", "profit_amount")
    contact_columns = ("customer_id", "first_name", "last_name", "email", "phone")
    address_columns = ("address", "city", "state", "country", "postal_code")
    return star.sales(CUSTOMER).select(
        *sale_columns,
        *amount_columns,
        *(f"customer.{name}" for name in contact_columns + address_columns),
    )


VIEWS = {
    "vw_sales_analysis": sales_analysis,
    "vw_daily_sales": daily_sales,
    "vw_inventory_status": inventory_status,
}


def publish_views(star: StarSchema, *view_names: str) -> None:
    """Register the given views (all by default) as temp views in this session."""
    for name in view_names or VIEWS:
        VIEWS[name](star).createOrReplaceTempView(name)


def publish_views_on_commit(warehouse: Warehouse, *view_names: str) -> None:
    """Register temp views over the latest commit.

    The views are refreshed whenever this application commits changes to a star schema table. They
    never expose uncommitted data, even if `warehouse` is an open transaction.
    """

    def refresh(name: str, committed: Warehouse, changed_tables: set[str]) -> None:
        if changed_tables & STAR_TABLES.keys():
            publish_views(WarehouseStarSchema(committed), name)

    for name in view_names or VIEWS:
        warehouse.follow(name, partial(refresh, name), set(STAR_TABLES))


def publish_star(warehouse: Warehouse) -> None:
    """Register all star schema tables and views as temp views, refreshed on commit.

    The product dimension also exposes `category_name` under the alias `category`.
    """

    def refresh(committed: Warehouse, changed_tables: set[str]) -> None:
        stored_tables = committed.read_all(changed_tables)
        for name in changed_tables:
            df = (
                stored_tables[name]
                if name in stored_tables
                else committed.read(STAR_TABLES[name])
            )
            if name == PRODUCT.table.name:
                df = df.withColumn("category", col("category_name"))
            df.createOrReplaceTempView(name)

    warehouse.follow("tables", refresh, set(STAR_TABLES))
    publish_views_on_commit(warehouse)


def _customer_name() -> Column:
    return full_name("customer.first_name", "customer.last_name").alias("customer_name")
