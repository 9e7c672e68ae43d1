"""Approximate quantiles, frequent keys and distinct buyer counts from fixed-size mergeable sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    when,
    year,
)

from starloom.model.table import ID, MONEY, Field, Table
from starloom.operators.sketches import distinct_sketch, merge_salt

# KLL sketch size that keeps the normalised rank error within 0.03% at 99% confidence.
QUANTILE_SKETCH_SIZE = 10_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

BUYER_SKETCHES = Table(
    "buyer_sketches",
    (
        Field("store_id", ID, required=True),
        Field("year", "int", required=True),
        Field("month", "int", required=True),
        Field("purchase_rows", "bigint", required=True),
        Field("buyers", "binary", required=True),
    ),
    key=("store_id", "year", "month"),
)


def amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate sales amount percentiles per store and across all stores."""
    fractions = [percentile / 100 for percentile in percentiles]
    cents = (col("sales_amount") * 100).cast("bigint")
    partial_sketches = sales.groupBy("store_id", merge_salt()).agg(
        count("*").alias("row_count"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE})")
    aggregates = [F.sum("row_count").alias("row_count"), merged_sketch.alias("sketch")]
    store_sketches = partial_sketches.groupBy("store_id").agg(*aggregates)
    return (
        store_sketches.rollup("store_id")
        .agg(grouping("store_id").cast("boolean").alias("all_stores"), *aggregates)
        .withColumn("percentile", lit(list(percentiles)))
        .withColumn("cents", kll_sketch_get_quantile_bigint("sketch", lit(fractions)))
        .withColumn("point", explode(arrays_zip("percentile", "cents")))
        .withColumn("amount", expr("point.cents * 0.01").cast(MONEY))
        .select("all_stores", "store_id", "point.percentile", "row_count", "amount")
    )


def frequent_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: IDs making up at least `min_share` of its non-null values.

    Less frequent IDs may also be returned, but none below half of `min_share`. A single scan builds
    a frequent-items sketch per column, sized so that its error is well within the `min_share / 4`
    margin on either side of the reporting threshold.
    """
    threshold = 0.75 * min_share
    k = ceil(2 / min_share)
    max_tracked = ceil(40 / min_share)
    sketch_expr = f"approx_top_k_accumulate(id, {max_tracked}) AS sketch"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k}) AS top"
    return (
        df.unpivot([], list(columns), "column_name", "id")
        .filter(isnotnull("id"))
        .groupBy("column_name", merge_salt())
        .agg(count("*").alias("rows"), expr(sketch_expr))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("non_null_rows"), expr(top_k_expr))
        .select("column_name", "non_null_rows", inline("top"))
        .filter(col("count") >= threshold * col("non_null_rows"))
        .selectExpr(
            "column_name", "item AS id", "non_null_rows", "count AS estimated_rows"
        )
    )


def buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs per store and month of `transaction_time`."""
    return (
        purchases.filter(isnotnull("customer_id") & isnotnull("store_id"))
        .groupBy(
            "store_id",
            year("transaction_time").alias("year"),
            month("transaction_time").alias("month"),
            merge_salt(),
        )
        .agg(count("*").alias("rows"), distinct_sketch("customer_id").alias("buyers"))
        .groupBy(*BUYER_SKETCHES.key)
        .agg(
            F.sum("rows").alias("purchase_rows"),
            hll_union_agg("buyers").alias("buyers"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per store-month, store-year, year and overall."""
    grouping_sets = [("store_id", "year", "month"), ("store_id", "year"), ("year",), ()]
    level = (
        when(isnotnull("month"), "store_month")
        .when(isnotnull("store_id"), "store_year")
        .when(isnotnull("year"), "year")
        .otherwise("all")
    )
    return (
        sketches.groupingSets(grouping_sets, *BUYER_SKETCHES.key)
        .agg(
            F.sum("purchase_rows").alias("purchase_rows"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
        )
        .select(level.alias("level"), "*")
    )
