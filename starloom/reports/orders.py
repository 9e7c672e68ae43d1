"""Order fulfilment metrics and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from starloom.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    year_month,
)
from starloom.operators.cooccurrence import find_frequent_pairs
from starloom.operators.joins import lookup
from starloom.operators.percentiles import exact_percentiles
from starloom.operators.sales import deduplicate_lines
from starloom.sources.scratch import ScratchSpace

SHIPPING_PERCENTILES = {"median_hours": 50, "p90_hours": 90}


def fulfilment_metrics(orders: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute shipped and late counts and exact hours-to-ship percentiles per store and month.

    Orders shipped before their order date are counted as `impossible` and excluded from the
    shipping metrics.
    """
    group_columns = ["store_id", "year_month"]
    elapsed = micros_between("order_date", "shipped_date")
    with_duration = orders.withColumns(
        {"year_month": year_month("order_date"), "micros": when(elapsed >= 0, elapsed)}
    )
    shipped_date = col("shipped_date")
    counts = with_duration.groupBy(*group_columns).agg(
        count("*").alias("order_count"),
        count_if(shipped_date.isNull()).alias("unshipped"),
        count_if(shipped_date < col("order_date")).alias("impossible"),
        count("micros").alias("shipped"),
        count_if(isnotnull("micros") & (shipped_date > col("required_date"))).alias(
            "late"
        ),
    )
    percents = list(SHIPPING_PERCENTILES.values())
    bucket_widths = (MICROS_PER_HOUR, MICROS_PER_SECOND)
    hours_exprs = [
        F.max(when(col("percent") == percent, col("micros") / MICROS_PER_HOUR)).alias(
            name
        )
        for name, percent in SHIPPING_PERCENTILES.items()
    ]
    percentiles = exact_percentiles(
        with_duration, group_columns, "micros", percents, bucket_widths, scratch
    )
    return lookup(
        counts,
        percentiles.groupBy(*group_columns).agg(*hours_exprs),
        group_columns,
        nulls_match=True,
    )


def bought_together(
    details: DataFrame, scratch: ScratchSpace, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` orders and compute their lift."""
    basket_items = scratch.save(deduplicate_lines(details).toDF("basket", "item"))
    basket_count = basket_items.select("basket").distinct().count()
    support_product = col("support_a").cast("double") * col("support_b")
    return find_frequent_pairs(basket_items, min_baskets, scratch).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "together",
        col("support_a").alias("baskets_a"),
        col("support_b").alias("baskets_b"),
        (col("together") * float(basket_count) / support_product).alias("lift"),
    )
