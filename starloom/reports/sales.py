"""Sales by channel, week, category and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnotnull,
    lit,
    row_number,
    weekofyear,
    when,
    year,
)

from starloom.functions.dates import cast_to_date, is_weekend, iso_year
from starloom.functions.money import safe_ratio
from starloom.model.table import MONEY
from starloom.operators.joins import lookup, lookup_as_of
from starloom.operators.merge import roll_up
from starloom.operators.sales import sales_aggregates
from starloom.sources.scratch import ScratchSpace


def compare_channels(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by month, category and channel. Unmatched products get a null category."""
    per_product = sales.groupBy("year_month", "product_id", "channel").agg(
        count("*").alias("line_count"), *sales_aggregates()
    )
    enriched = lookup(
        per_product, products.select("product_id", "category_name"), "product_id"
    )
    return roll_up(
        enriched.drop("product_id"), ["year_month", "category_name", "channel"]
    )


def weekly_store_sales(sales: DataFrame) -> DataFrame:
    """Compute total sales, weekend sales and year-over-year growth per store and ISO week."""
    day = cast_to_date("transaction_time")
    weekend_amount = when(is_weekend(day), col("sales_amount")).otherwise(
        lit(0).cast(MONEY)
    )
    prior_year_window = (
        Window.partitionBy("store_id", "week").orderBy("iso_year").rangeBetween(-1, -1)
    )
    prior_sales = col("prior_year_sales")
    return (
        sales.filter(isnotnull("store_id"))
        .groupBy(
            "store_id", iso_year(day).alias("iso_year"), weekofyear(day).alias("week")
        )
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum(weekend_amount).alias("weekend_sales"),
        )
        .withColumn("prior_year_sales", F.max("total_sales").over(prior_year_window))
        .withColumn("growth", safe_ratio(col("total_sales") - prior_sales, prior_sales))
    )


def top_products(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N products by sales per year and category, with their share of category sales.

    Ties are broken by the lowest product ID. Each task applies the top-N limit before the ranking
    shuffle, and category totals are aggregated separately, so no task processes a whole category.
    """
    per_product = sales.groupBy(
        year("transaction_time").alias("year"), "product_id"
    ).agg(F.sum("sales_amount").alias("total_sales"))
    product_attributes = products.select("product_id", "product_name", "category_name")
    enriched = lookup(per_product, product_attributes, "product_id", "inner")
    group_keys = ["year", "category_name"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("total_sales"), "product_id"
    )
    ranked = enriched.withColumn("position", row_number().over(rank_window))
    category_totals = enriched.groupBy(*group_keys).agg(
        F.sum("total_sales").alias("category_sales")
    )
    return lookup(
        ranked.filter(col("position") <= top_n), category_totals, group_keys
    ).select(
        *group_keys,
        "position",
        "product_id",
        "product_name",
        "total_sales",
        safe_ratio(col("total_sales"), col("category_sales")).alias("share"),
    )


def restated_category_sales(
    sales: DataFrame, product_history: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Aggregate yearly sales by product category as of the sale date and by current category.

    `product_history` contains the rows from all product extracts.
    """
    latest_first_window = Window.partitionBy("product_id").orderBy(desc("extract_date"))
    categories = product_history.select(
        "product_id",
        col("extract_date").alias("effective_date"),
        col("category_name").alias("category_then"),
        first("category_name").over(latest_first_window).alias("category_now"),
    )
    daily_totals = sales.groupBy(
        "product_id", cast_to_date("transaction_time").alias("day")
    ).agg(count("*").alias("line_count"), F.sum("sales_amount").alias("total_sales"))
    enriched = (
        lookup_as_of(daily_totals, categories, "product_id", "day", scratch)
        .filter(isnotnull("category_now"))
        .withColumn("year", year("day"))
        .drop("product_id", "day", "effective_date")
    )
    return roll_up(enriched, ["year", "category_then", "category_now"])
