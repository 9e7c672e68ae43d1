"""Daily demand forecasting per store, modeled as level x growth x month x weekday."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    month,
    regr_slope,
    sequence,
    try_divide,
    when,
    year,
)

from starloom.functions.dates import Period, cast_to_date, day_of_week
from starloom.operators.calendar import build_calendar
from starloom.operators.joins import lookup
from starloom.operators.sales import deduplicate_lines
from starloom.sources.scratch import ScratchSpace

# Weight of each year relative to the following one when estimating a store's demand level.
YEARLY_DECAY = 0.5


def daily_demand(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate the ordered quantity by store and day."""
    headers = orders.filter(isnotnull("store_id")).select(
        "order_id", "store_id", cast_to_date("order_date").alias("full_date")
    )
    lines = lookup(deduplicate_lines(details, "quantity"), headers, "order_id", "inner")
    return lines.groupBy("store_id", "full_date").agg(
        F.sum("quantity").alias("quantity")
    )


def forecast_demand(
    demand: DataFrame, history: Period, scratch: ScratchSpace
) -> DataFrame:
    """Forecast the next year's daily demand for each store with sales in `history`.

    `history` must span whole years. The output also includes the actual demand, which is not used
    for training, and a flat baseline: the store's daily average in the last year of history.
    """
    last_year = history.last.year
    horizon = Period.years(last_year + 1, last_year + 1)
    demand = scratch.save(demand)
    history_df = demand.filter(history.covers("full_date"))
    chain_demand = scratch.save(_aggregate_chain_demand(history_df, history))

    # Scale each past year to the forecast year by the growth trend, weighting recent years more.
    growth = _estimate_yearly_growth(chain_demand)
    age = last_year - year("full_date")
    total_weight = sum(
        YEARLY_DECAY**years for years in range(last_year - history.first.year + 1)
    )
    weighted = (
        col("quantity")
        * F.pow(growth, age + 1)
        * F.pow(YEARLY_DECAY, age)
        / total_weight
    )
    last_year_qty = when(age == 0, col("quantity")).otherwise(0)
    store_levels = history_df.groupBy("store_id").agg(
        (F.sum(weighted) / horizon.days).alias("level"),
        (F.sum(last_year_qty) / Period.years(last_year, last_year).days).alias(
            "baseline_quantity"
        ),
    )

    forecast_dates = sequence(lit(horizon.first), lit(horizon.last))
    store_days = store_levels.withColumn("full_date", explode(forecast_dates))
    forecast = col("level")
    for season, extract_season in {"month": month, "day_of_week": day_of_week}.items():
        ratio = try_divide(F.sum("quantity"), F.sum("year_average")).alias(
            f"{season}_factor"
        )
        factors = chain_demand.groupBy(season).agg(ratio)
        store_days = lookup(
            store_days.withColumn(season, extract_season("full_date")), factors, season
        )
        forecast = forecast * coalesce(f"{season}_factor", lit(1.0))
    return lookup(
        store_days,
        demand.filter(horizon.covers("full_date")),
        ["store_id", "full_date"],
    ).select(
        "store_id",
        "full_date",
        coalesce("quantity", lit(0)).alias("actual_quantity"),
        "baseline_quantity",
        greatest(forecast, lit(0.0)).alias("forecast_quantity"),
    )


def _aggregate_chain_demand(history_df: DataFrame, history: Period) -> DataFrame:
    """Return chain-wide demand for every day in `history`, with that year's daily average."""
    totals = history_df.groupBy("full_date").agg(F.sum("quantity").alias("quantity"))
    calendar = build_calendar(history_df.sparkSession, history)
    return (
        lookup(
            calendar.select("full_date", "year", "month", "day_of_week"),
            totals,
            "full_date",
        )
        .fillna(0, "quantity")
        .withColumn("year_average", avg("quantity").over(Window.partitionBy("year")))
    )


def _estimate_yearly_growth(chain_demand: DataFrame) -> float:
    """Estimate the annual growth factor by fitting an exponential trend to the yearly averages."""
    return (
        chain_demand.agg(exp(regr_slope(log("year_average"), "year"))).first()[0] or 1.0
    )
