"""Date dimension and SCD Type 2 queries for products, customers, employees and stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from starloom.functions.dates import cast_to_date
from starloom.model.star import CUSTOMER, EMPLOYEE, PRODUCT, STORE, WEB_CUSTOMER
from starloom.model.table import Dimension
from starloom.operators.calendar import build_calendar, get_covering_period
from starloom.operators.history import preview_changes, compute_scd2_changes
from starloom.operators.joins import lookup, lookup_as_of
from starloom.operators.members import get_latest_state, get_valid_dimension_rows
from starloom.operators.sales import deduplicate_lines
from starloom.plans.dimensions import load_extracts_incrementally, load_snapshots
from starloom.queries.schedule import FIRST_RUN_DAY, LAST_RUN_DAY, build_two_run_inputs
from starloom.sources.extracts import Extracts
from starloom.sources.rows import create_empty_df
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse


def dim_date_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a date dimension covering all POS sales, including the day of the month."""
    period = get_covering_period(
        Extracts(spark, source_dir)["till_sales"], "transaction_time"
    )
    return build_calendar(spark, period).drop("week", "is_holiday")


def dim_date_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a date dimension covering all store orders, including the ISO week."""
    period = get_covering_period(
        Extracts(spark, source_dir)["store_orders"], "order_date"
    )
    return build_calendar(spark, period).drop("day")


def dim_product_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD2 history of each product's name, category and price."""
    return _read_versions(_load_history(spark, source_dir, [PRODUCT]), PRODUCT)


def dim_product_same_day_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product history with one load date per month; same-day changes overwrite a version."""
    warehouse = _load_history(
        spark, source_dir, [PRODUCT], load_day=trunc("extract_date", "month")
    )
    return warehouse.read(PRODUCT.table).select(*PRODUCT.history_columns, "overwrites")


def dim_customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD2 history of web customers, with names split into first and last."""
    return _read_versions(
        _load_history(spark, source_dir, [WEB_CUSTOMER]), WEB_CUSTOMER
    )


def dim_customer_full_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD2 history of each retail customer's name, contact details and location."""
    return _read_versions(_load_history(spark, source_dir, [CUSTOMER]), CUSTOMER)


def dim_employee_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return employee SCD2 history, referencing the supervisor version valid at the time."""
    return _read_versions(_load_history(spark, source_dir, [EMPLOYEE]), EMPLOYEE)


def dim_store_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store SCD2 history, referencing the manager version valid at the time."""
    return _read_versions(_load_history(spark, source_dir, [EMPLOYEE, STORE]), STORE)


def dim_product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the products the next load would insert or update, with old and new values."""
    extracts = Extracts(spark, source_dir)
    existing_products = get_latest_state(extracts.up_to(FIRST_RUN_DAY), PRODUCT)
    aliases = {
        "product_name": "name",
        "category_name": "category",
        "unit_price": "price",
    }
    value_columns = [
        col(side)[column].alias(f"{side}_{alias}")
        for column, alias in aliases.items()
        for side in ("old", "new")
    ]
    changes = preview_changes(
        existing_products, get_latest_state(extracts, PRODUCT), PRODUCT
    )
    return changes.select("product_id", "action", *value_columns)


def dim_product_insert_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the new products inserted by the second of two nightly loads."""
    return _opened_by_second_load(spark, source_dir, PRODUCT).filter("version = 1")


def dim_product_new_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return new versions of existing products inserted by the second of two nightly loads."""
    return _opened_by_second_load(spark, source_dir, PRODUCT).filter("version > 1")


def dim_product_expire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product versions expired by the second of two nightly loads."""
    return _load_two_snapshots(spark, source_dir, PRODUCT).filter("NOT is_current")


def dim_customer_insert_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the new web customers inserted by the second of two nightly loads."""
    return _opened_by_second_load(spark, source_dir, WEB_CUSTOMER).filter("version = 1")


def dim_customer_expire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the web customer versions expired by the second of two nightly loads."""
    return _load_two_snapshots(spark, source_dir, WEB_CUSTOMER).filter("NOT is_current")


def join_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order line to the product version valid as of its order date."""
    extracts = Extracts(spark, source_dir)
    products = get_valid_dimension_rows(extracts, PRODUCT).withColumn(
        "effective_date", col("extract_date")
    )
    versions = compute_scd2_changes(
        create_empty_df(spark, PRODUCT.table), products, PRODUCT
    ).select(
        "product_id",
        "version",
        "effective_date",
        "product_name",
        "category_name",
        col("unit_price").alias("list_price"),
    )
    order_dates = extracts["store_orders"].select(
        "order_id", cast_to_date("order_date").alias("order_day")
    )
    lines = lookup(
        deduplicate_lines(extracts["order_details"]), order_dates, "order_id", "inner"
    )
    return lookup_as_of(lines, versions, "product_id", "order_day", ScratchSpace(spark))


def _load_history(
    spark: SparkSession,
    source_dir: str,
    dimensions: Sequence[Dimension],
    load_day: Column | None = None,
) -> Warehouse:
    """Load dimension history up to the first run, then merge all later extracts into it."""
    warehouse = Warehouse.temporary(spark)
    for extracts, _ in build_two_run_inputs(Extracts(spark, source_dir)):
        load_extracts_incrementally(warehouse, extracts, dimensions, load_day)
    return warehouse


def _load_two_snapshots(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    for extracts, day in build_two_run_inputs(Extracts(spark, source_dir)):
        load_snapshots(warehouse, extracts, [dimension], day)
    return _read_versions(warehouse, dimension)


def _opened_by_second_load(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    versions = _load_two_snapshots(spark, source_dir, dimension)
    return versions.filter(col("effective_date") == lit(LAST_RUN_DAY))


def _read_versions(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    return warehouse.read(dimension.table).select(dimension.history_columns)
