"""Predict which customers will order again next year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from starloom.functions.dates import cast_to_date
from starloom.learning.logistic import fit_logistic_regression

FEATURES = ("frequency", "last_year", "recency_days", "tenure", "orders_missed")

# Smoothing prior added to a customer's order span, so one or two orders do not inflate the rate.
PACE_PRIOR_DAYS = 180


def predict_repeat_purchases(orders: DataFrame, year: int) -> DataFrame:
    """Predict the `probability` of an order in `year` for each customer with an earlier order.

    The model is trained on the previous year's features and labels, so no data from `year` leaks
    into training. `ordered_again` is the actual outcome, included for evaluation.
    """
    probability = fit_logistic_regression(
        _build_customer_features(orders, year - 1), FEATURES, "ordered_again"
    )
    return _build_customer_features(orders, year).select(
        "customer_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        probability.alias("probability"),
    )


def _build_customer_features(orders: DataFrame, year: int) -> DataFrame:
    """Build customer features as of the start of `year`, with that year's `ordered_again` label."""
    order_year = F.year("order_date")
    year_start = lit(date(year, 1, 1))
    past_order_date = when(order_year < year, cast_to_date("order_date"))
    count = col("past_orders")
    recency = col("recency_days")
    age = col("age_days")
    return (
        orders.filter(isnotnull("customer_id") & (order_year <= year))
        .groupBy("customer_id")
        .agg(
            F.count(past_order_date).alias("past_orders"),
            datediff(year_start, F.max(past_order_date)).alias("recency_days"),
            datediff(year_start, F.min(past_order_date)).alias("age_days"),
            log1p(count_if(order_year == year - 1)).alias("last_year"),
            bool_or(order_year == year).alias("ordered_again"),
        )
        .filter(count > 0)
        .withColumn("frequency", log1p(count))
        .withColumn("tenure", log(age + 30))
        .withColumn(
            "orders_missed", log1p(count * recency / (age - recency + PACE_PRIOR_DAYS))
        )
    )
