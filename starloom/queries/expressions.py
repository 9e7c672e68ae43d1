"""Example queries for the row-level date, text and money expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from starloom.functions import dates
from starloom.functions.money import gross_amount, order_amounts
from starloom.functions.text import full_name, split_name
from starloom.model.table import TIME
from starloom.queries.schedule import LAST_RUN_CLOCK
from starloom.sources.extracts import Extracts

EXACT_AMOUNT = "decimal(30,4)"


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the year, quarter, month and day from each order date."""
    return _project_order_columns(
        spark,
        source_dir,
        year=year("order_date"),
        quarter=quarter("order_date"),
        month=month("order_date"),
        day=dayofmonth("order_date"),
    )


def date_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ISO week and ISO week-numbering year of each order."""
    day = dates.cast_to_date("order_date")
    return _project_order_columns(
        spark, source_dir, iso_year=dates.iso_year(day), week=weekofyear(day)
    )


def date_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return _project_order_columns(
        spark, source_dir, day_of_week=dates.day_of_week("order_date")
    )


def date_month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the padded English month name for each order."""
    return _project_order_columns(
        spark, source_dir, month_name=dates.month_name(dates.cast_to_date("order_date"))
    )


def date_day_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the padded English weekday name for each order."""
    return _project_order_columns(
        spark, source_dir, day_name=dates.day_name(dates.cast_to_date("order_date"))
    )


def date_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dates one day before and one day after each order."""
    day = dates.cast_to_date("order_date")
    day_before = date_sub(day, 1)
    day_after = date_add(day, 1)
    return _project_order_columns(
        spark, source_dir, day_before=day_before, day_after=day_after
    )


def timestamp_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order timestamp to a date and a date dimension key."""
    day = dates.cast_to_date("order_date")
    return _project_order_columns(
        spark, source_dir, order_day=day, date_key=dates.date_key(day)
    )


def cast_temporal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each order timestamp as an ISO string, then cast it to a date and a timestamp."""
    iso = dates.format_timestamp(col("order_date"))
    return _project_order_columns(
        spark, source_dir, iso=iso, as_date=iso.cast("date"), as_time=iso.cast(TIME)
    )


def load_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the run's fixed load timestamp and each order's age in days as of that date."""
    loaded_at = lit(LAST_RUN_CLOCK.isoformat()).cast(TIME)
    age_days = datediff(loaded_at.cast("date"), dates.cast_to_date("order_date"))
    return _project_order_columns(
        spark, source_dir, loaded_at=loaded_at, age_days=age_days
    )


def null_coalesce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first non-null of each order's shipped, required and order dates."""
    best_known_date = coalesce("shipped_date", "required_date", "order_date")
    return _project_order_columns(spark, source_dir, best_known_date=best_known_date)


def string_split_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the name in each web customer row into first and last names."""
    customers = Extracts(spark, source_dir)["web_customers"]
    return customers.select("customer_id", "name").withColumns(split_name("name"))


def string_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concatenate the first and last names in each retail customer row."""
    name = full_name("first_name", "last_name").alias("customer_name")
    return Extracts(spark, source_dir)["customers"].select(
        "customer_id", "extract_date", name
    )


def decimal_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each order line's exact gross, sales and reversal amounts without rounding."""
    exact_sales = (gross_amount() * (1 - col("discount"))).cast(EXACT_AMOUNT)
    amounts = {
        "gross_amount": gross_amount(),
        "exact_sales": exact_sales,
        "reversal": -exact_sales,
    }
    details = Extracts(spark, source_dir)["order_details"]
    return details.withColumns(amounts).select("order_id", "product_id", *amounts)


def decimal_store_rounding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round each order line's four amounts to cents, returning null for any that overflow."""
    amounts = order_amounts()
    details = Extracts(spark, source_dir)["order_details"]
    return details.withColumns(amounts).select("order_id", "product_id", *amounts)


def _project_order_columns(
    spark: SparkSession, source_dir: str, **columns: Column
) -> DataFrame:
    orders = Extracts(spark, source_dir)["store_orders"]
    return orders.withColumns(columns).select("order_id", *columns)
