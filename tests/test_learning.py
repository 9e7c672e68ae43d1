"""Test models for accuracy on a held-out year, data leakage and valid output on edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, lit

from starloom.learning.demand import daily_demand, forecast_demand
from starloom.learning.late_shipment import predict_late_shipments
from starloom.learning.repeat_purchase import predict_repeat_purchases
from starloom.learning.segments import segment_customers
from starloom.operators.calendar import build_calendar
from starloom.queries import estimates
from starloom.queries.estimates import HELD_OUT_YEAR, TRAINING_YEARS
from starloom.sources.extracts import Extracts
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql
from tests.shop import DAY_1, create_source_df, values

# Map each model to its prediction column, that column's bounds and reference SQL for the rest.
MODELS = {
    estimates.repeat_purchase_model: (
        ("probability", 0, 1),
        """
        SELECT customer_id, count(*) FILTER (year(order_date) < 2025) AS past_orders,
            (DATE '2025-01-01' - max(order_date::DATE) FILTER (year(order_date) < 2025))::INT
                AS recency_days,
            bool_or(year(order_date) = 2025) AS ordered_again
        FROM store_orders WHERE customer_id IS NOT NULL AND year(order_date) >= 2020
        GROUP BY 1 HAVING past_orders > 0
        """,
    ),
    estimates.late_shipment_model: (
        ("probability", 0, 1),
        """
        SELECT order_id,
            if(shipped_date >= order_date, shipped_date > required_date, NULL) AS is_late
        FROM store_orders WHERE year(order_date) = 2025 AND required_date IS NOT NULL
        """,
    ),
    estimates.customer_segments: (
        ("segment", 0, 4),
        """
        SELECT customer_id, (DATE '2025-01-01' - max(transaction_time)::DATE)::INT AS recency_days,
            count(DISTINCT transaction_id) AS receipts,
            sum(sales_amount)::DECIMAL(20, 2) AS total_spent
        FROM till_sales
        WHERE customer_id IS NOT NULL AND year(transaction_time) BETWEEN 2020 AND 2024 GROUP BY 1
        """,
    ),
    estimates.store_demand_forecast: (
        ("forecast_quantity", 0, 1e18),
        """
        SELECT store_id, day::DATE AS full_date,
            coalesce(sum(units) FILTER (sold_on = day), 0)::BIGINT AS actual_quantity,
            coalesce(sum(units) FILTER (year(sold_on) = 2024), 0) / 366 AS baseline_quantity
        FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days (day), (
            SELECT store_id, order_date::DATE AS sold_on, sum(quantity) AS units
            FROM (SELECT DISTINCT * FROM order_details) JOIN store_orders USING (order_id)
            WHERE store_id IS NOT NULL GROUP BY ALL
        )
        GROUP BY 1, 2 HAVING bool_or(year(sold_on) BETWEEN 2020 AND 2024)
        """,
    ),
}


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def run_and_validate_model(spark, model, input_dir) -> pd.DataFrame:
    """Return a model's output after checking prediction bounds and the other columns against SQL."""
    (prediction_column, lower_bound, upper_bound), sql = MODELS[model]
    result = model(spark, str(input_dir))
    assert_matches_sql(result, sql, input_dir, open_columns=[prediction_column])
    predictions = result.toArrow().to_pandas()
    assert predictions[prediction_column].between(lower_bound, upper_bound).all()
    return predictions


def area_under_curve(scores: pd.DataFrame, label_column: str) -> float:
    labeled = scores.dropna(subset=label_column)
    is_positive = labeled[label_column].astype(bool)
    mean_rank = labeled.probability.rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def assert_same_scores(
    expected: pd.DataFrame, actual, join_keys: list[str], column: str
) -> None:
    merged = expected.merge(actual.toArrow().to_pandas(), on=join_keys, how="outer")
    np.testing.assert_allclose(merged[f"{column}_x"], merged[f"{column}_y"], rtol=1e-6)


@pytest.mark.parametrize(
    "tables", [generate_edge_case_tables(seed=3), {}], ids=["awkward", "empty"]
)
@pytest.mark.parametrize("model", MODELS)
def test_predictions_stay_within_bounds(spark, tmp_path, model, tables):
    run_and_validate_model(spark, model, write_tables(tmp_path, tables))


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(spark, sample):
    scores = run_and_validate_model(spark, estimates.repeat_purchase_model, sample)
    assert area_under_curve(scores, "ordered_again") > 0.8
    training_orders = Extracts(spark, sample)["store_orders"].where(
        TRAINING_YEARS.covers("order_date")
    )
    assert_same_scores(
        scores,
        predict_repeat_purchases(training_orders, 2025),
        ["customer_id"],
        "probability",
    )


def test_late_shipment_model_meets_auc_threshold_without_leakage(
    spark, sample, scratch
):
    scores = run_and_validate_model(spark, estimates.late_shipment_model, sample)
    assert area_under_curve(scores, "is_late") > 0.84
    orders = Extracts(spark, sample)["store_orders"]
    unshipped = orders.where(HELD_OUT_YEAR.covers("order_date")).select(
        "order_id",
        "store_id",
        "order_date",
        "required_date",
        lit(None).cast("timestamp_ntz").alias("shipped_date"),
    )
    training_orders = orders.where(TRAINING_YEARS.covers("order_date"))
    leak_free_scores = predict_late_shipments(training_orders, unshipped, scratch)
    assert_same_scores(scores, leak_free_scores, ["order_id"], "probability")


def test_demand_forecast_beats_baseline_without_leakage(spark, sample, scratch):
    forecast = run_and_validate_model(spark, estimates.store_demand_forecast, sample)
    squared_error = ((forecast.forecast_quantity - forecast.actual_quantity) ** 2).sum()
    assert (
        squared_error
        < 0.97 * ((forecast.baseline_quantity - forecast.actual_quantity) ** 2).sum()
    )
    extracts = Extracts(spark, sample)
    training_orders = extracts["store_orders"].where(
        TRAINING_YEARS.covers("order_date")
    )
    leak_free_forecast = forecast_demand(
        daily_demand(training_orders, extracts["order_details"]),
        TRAINING_YEARS,
        scratch,
    )
    assert_same_scores(
        forecast, leak_free_forecast, ["store_id", "full_date"], "forecast_quantity"
    )


def test_segmentation_converges_to_compact_clusters(spark, sample):
    customers = run_and_validate_model(spark, estimates.customer_segments, sample)
    total_spent = customers.total_spent.astype(float).clip(lower=0)
    features = np.column_stack(
        [customers.recency_days, np.log1p(customers.receipts), np.log1p(total_spent)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == n].mean(axis=0) for n in range(5)]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == customers.segment).mean() > 0.97
    assert ((features - centroids[customers.segment]) ** 2).sum() < 0.33 * (
        features**2
    ).sum()


def test_models_handle_insufficient_training_data(spark, scratch):
    identical_purchases = create_source_df(
        spark, "till_sales", [{}, {"customer_id": 2}]
    )
    assert values(
        segment_customers(identical_purchases, DAY_1, scratch), "segment"
    ) == [(0,), (0,)]
    single_order = create_source_df(spark, "store_orders", [{}])
    assert values(predict_repeat_purchases(single_order, 2024), "probability") == [
        (0.5,)
    ]


def test_demand_forecast_extrapolates_exponential_growth(spark, scratch):
    calendar = build_calendar(spark, TRAINING_YEARS)
    quantity_expr = "bigint(1000 * pow(1.4, year - 2020)) AS quantity"
    demand = calendar.selectExpr("1L AS store_id", "full_date", quantity_expr)
    forecast = forecast_demand(demand, TRAINING_YEARS, scratch)
    [mean] = forecast.agg(avg("forecast_quantity")).first()
    assert mean == pytest.approx(1000 * 1.4**5, rel=0.01)


def test_late_shipment_model_trains_on_orders_with_long_lead_times(spark, scratch):
    order = {"required_date": "2023-07-21", "shipped_date": "2023-08-01"}
    late_orders = create_source_df(spark, "store_orders", [order] * 9)
    assert (
        predict_late_shipments(late_orders, late_orders, scratch).first().probability
        > 0.8
    )
