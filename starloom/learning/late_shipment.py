"""Predict which orders will ship after their required date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    greatest,
    isnotnull,
    lit,
    log1p,
    month,
    when,
)

from starloom.functions.dates import MICROS_PER_HOUR, micros_between
from starloom.learning.logistic import fit_logistic_regression
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace

# Categorical features that affect shipping time, all known when an order is placed.
FACTORS = ("store_id", "month", "weekday")

# Smoothing prior: shrink each effect as if it had this many extra orders of average shipping time.
PRIOR_ORDERS = 3


def predict_late_shipments(
    history: DataFrame, orders: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Predict the late shipment `probability` for each order that has a required date.

    The features are the promised lead time and the store, month and weekday delay effects from
    `history`. `is_late` is the actual outcome where known, and is not used for scoring.
    """
    labeled_df = _build_order_features(history).filter(isnotnull("is_late"))
    effects = scratch.save(_estimate_delay_effects(labeled_df))

    def join_effects(df: DataFrame) -> DataFrame:
        for factor in FACTORS:
            factor_effects = effects.filter(col("factor") == factor)
            lookup_df = factor_effects.select(
                "level", col("effect").alias(f"{factor}_effect")
            )
            df = lookup(df, lookup_df, {factor: "level"}).fillna(
                0.0, f"{factor}_effect"
            )
        return df

    feature_cols = ["time_promised", *(f"{factor}_effect" for factor in FACTORS)]
    probability = fit_logistic_regression(
        join_effects(labeled_df), feature_cols, "is_late"
    )
    scoring_df = join_effects(_build_order_features(orders))
    return scoring_df.select("order_id", "is_late", probability.alias("probability"))


def _build_order_features(orders: DataFrame) -> DataFrame:
    """Build features for orders that have a required date, with durations in log-scaled hours."""

    def log_hours(end_col: str) -> Column:
        return log1p(
            greatest(micros_between("order_date", end_col), lit(0)) / MICROS_PER_HOUR
        )

    shipped = col("shipped_date")
    return orders.filter(isnotnull("required_date")).select(
        "order_id",
        "store_id",
        month("order_date").alias("month"),
        dayofweek("order_date").alias("weekday"),
        log_hours("required_date").alias("time_promised"),
        log_hours("shipped_date").alias("time_taken"),
        when(shipped >= col("order_date"), shipped > col("required_date")).alias(
            "is_late"
        ),
    )


def _estimate_delay_effects(labeled_df: DataFrame) -> DataFrame:
    """Estimate the smoothed deviation from mean log shipping time per `factor` and `level`."""
    average = labeled_df.agg(avg("time_taken")).first()[0] or 0.0
    return (
        labeled_df.unpivot("time_taken", list(FACTORS), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            (F.sum(col("time_taken") - average) / (count("*") + PRIOR_ORDERS)).alias(
                "effect"
            )
        )
    )
