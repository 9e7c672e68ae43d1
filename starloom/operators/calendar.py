"""Date dimension generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from starloom.functions import dates
from starloom.functions.dates import Period
from starloom.operators.merge import update_from


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one row per day. `week` is the ISO week, which can belong to an adjacent `year`."""
    dates_df = spark.range(0, period.days, numPartitions=1).select(
        date_add(lit(period.first), col("id").cast("int")).alias("full_date")
    )
    day = col("full_date")
    return dates_df.select(
        dates.date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dates.month_name(day).alias("month_name"),
        weekofyear(day).alias("week"),
        dayofmonth(day).alias("day"),
        dates.day_of_week(day).alias("day_of_week"),
        dates.day_name(day).alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
        lit(False).alias("is_holiday"),
    )


def mark_holidays(calendar_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Set `is_holiday` for the dates listed in the `full_date` column of `holidays_df`."""
    holiday_dates = holidays_df.select("full_date").distinct()
    return update_from(
        calendar_df, holiday_dates, "full_date", {"is_holiday": lit(True)}
    )


def get_covering_period(df: DataFrame, column: str) -> Period:
    """Return the period from a column's min to max date, or an empty period if it has no dates."""
    day = dates.cast_to_date(column)
    min_date, max_date = df.agg(F.min(day), F.max(day)).first()
    return Period(min_date or dates.END_OF_TIME, max_date or dates.DATE_KEY_EPOCH)
