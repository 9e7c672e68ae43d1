"""Sales rollup over the calendar hierarchy, with exact distinct counts at every level.

Grouping sets would shuffle each receipt and customer once per level. Instead, window functions
order the occurrences of each ID, and only the first occurrence in each period is counted.
This makes distinct counts additive, so only a small table of monthly aggregates is rolled up.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    quarter,
    struct,
    when,
    year,
)

from starloom.functions.dates import month_index, month_start
from starloom.model.table import MONEY_TOTAL
from starloom.operators.joins import lookup

LEVELS = ("month", "quarter", "year", "all")


def calendar_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up receipts, customers, sales and profit to each calendar level, by country and overall."""
    enriched = lookup(
        sales, stores.select("store_id", "country"), "store_id"
    ).withColumn("month_number", month_index("transaction_time"))
    monthly = enriched.groupBy("country", "month_number").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("profit_amount").alias("total_profit"),
    )
    count_columns = {"receipts": "transaction_id", "customers": "customer_id"}
    for alias, column in count_columns.items():
        monthly = monthly.unionByName(
            _count_first_occurrences(enriched, column, alias), allowMissingColumns=True
        )

    rollup_keys = [
        _rollup_key(level, all_countries)
        for level in LEVELS
        for all_countries in (False, True)
    ]
    grain = ("period_level", "year", "quarter", "month", "all_countries", "country")
    amount_columns = ("total_sales", "total_profit")
    return (
        monthly.select(inline(array(*rollup_keys)), *count_columns, *amount_columns)
        .fillna(0, subset=list(count_columns))
        .groupBy(*grain)
        .agg(
            *(
                F.sum(when(col("is_first"), col(c)).otherwise(0)).alias(c)
                for c in count_columns
            ),
            *(F.sum(c).cast(MONEY_TOTAL).alias(c) for c in amount_columns),
        )
    )


def _count_first_occurrences(sales: DataFrame, column: str, alias: str) -> DataFrame:
    """Count distinct values per country and month, by the coarsest level at which they are new.

    Rows are deduplicated by value, country and month before the window functions run.
    """
    month = col("month_number")

    def first_occurrence_level(*partition_columns: str) -> Column:
        prev_month = lag(month).over(
            Window.partitionBy(column, *partition_columns).orderBy(month, "country")
        )
        return (
            when(prev_month.isNull(), LEVELS.index("all"))
            .when(floor(prev_month / 12) < floor(month / 12), LEVELS.index("year"))
            .when(floor(prev_month / 3) < floor(month / 3), LEVELS.index("quarter"))
            .when(prev_month < month, LEVELS.index("month"))
        )

    return (
        sales.filter(isnotnull(column))
        .select(column, "country", month)
        .distinct()
        .withColumn("new_overall", first_occurrence_level())
        .withColumn("new_in_country", first_occurrence_level("country"))
        .groupBy("country", month, "new_overall", "new_in_country")
        .agg(count("*").alias(alias))
    )


def _rollup_key(level: str, all_countries: bool) -> Column:
    """Build the grouping key and `is_first` flag for a monthly aggregate at the given level."""
    level_index = LEVELS.index(level)
    start_date = month_start(col("month_number"))
    date_parts = {
        "year": year(start_date),
        "quarter": quarter(start_date),
        "month": F.month(start_date),
    }
    return struct(
        lit(level).alias("period_level"),
        *(
            when(lit(level_index <= LEVELS.index(name)), part).alias(name)
            for name, part in date_parts.items()
        ),
        lit(all_countries).alias("all_countries"),
        when(lit(not all_countries), col("country")).alias("country"),
        (
            col("new_overall" if all_countries else "new_in_country") >= level_index
        ).alias("is_first"),
    )
