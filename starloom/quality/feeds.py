"""Feed monitoring: growth, volume anomalies and late-arriving orders.

Rows are aggregated by day or month first, so window inputs are bounded by the calendar size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    unix_date,
    when,
)

from starloom.functions.dates import (
    INITIAL_WATERMARK,
    month_index,
    month_start,
    year_month,
)
from starloom.functions.money import safe_ratio
from starloom.operators.joins import lookup
from starloom.sources.rows import union_with_table_name


def monthly_growth(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows added, running total and month-over-month growth per table and extract month."""
    running_window = Window.partitionBy("table_name").orderBy("period")
    rows_added = col("row_count")
    running_total = F.sum("row_count").over(running_window)
    return _count_arrivals(feeds, month_index("extract_date")).select(
        "table_name",
        year_month(month_start(col("period"))).alias("year_month"),
        rows_added.alias("rows_added"),
        running_total.alias("total_rows"),
        safe_ratio(rows_added, running_total - rows_added).alias("growth_rate"),
    )


def find_volume_anomalies(
    feeds: Mapping[str, DataFrame], weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Find days when a table's row count is over `factor` times above or below its baseline.

    The baseline is the median for the same weekday over the preceding `weeks` weeks. Days with
    insufficient history or a zero baseline are never flagged.
    """
    daily_window = Window.partitionBy("table_name").orderBy("period")
    lagged_counts = [
        lag("row_count", 7 * week).over(daily_window) for week in range(1, weeks + 1)
    ]
    sorted_counts = sort_array("earlier")
    row_count = col("row_count")
    baseline = col("usual_rows")
    direction = when(row_count * factor < baseline, "low").when(
        row_count > baseline * factor, "high"
    )
    return (
        _count_arrivals(feeds, unix_date("extract_date"))
        .withColumn("earlier", array(*lagged_counts))
        .filter(col("earlier")[weeks - 1].isNotNull())
        .withColumn(
            "usual_rows",
            (sorted_counts[(weeks - 1) // 2] + sorted_counts[weeks // 2]) / 2,
        )
        .filter((baseline > 0) & direction.isNotNull())
        .select(
            "table_name",
            date_from_unix_date("period").alias("extract_date"),
            row_count,
            baseline,
            direction.alias("direction"),
        )
    )


def find_orders_behind_watermark(orders: DataFrame) -> DataFrame:
    """Find late-arriving orders that a nightly extract skips because they predate its watermark."""
    prior_extracts_window = Window.orderBy("extract_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = coalesce(
        F.max("newest").over(prior_extracts_window), lit(INITIAL_WATERMARK)
    )
    watermarks = (
        orders.groupBy("extract_date")
        .agg(F.max("order_date").alias("newest"))
        .select("extract_date", watermark.alias("mark"))
    )
    # The lookup holds only two dates per calendar day, so it is safe to broadcast at any scale.
    return (
        lookup(orders, broadcast(watermarks), "extract_date", "inner")
        .filter("order_date < mark")
        .withColumn("days_behind", datediff("mark", "order_date"))
        .select(
            "order_id",
            "order_date",
            "extract_date",
            "mark",
            "days_behind",
            "total_amount",
        )
    )


def _count_arrivals(feeds: Mapping[str, DataFrame], period: Column) -> DataFrame:
    """Count each table's rows per integer `period`, zero-filling between its first and last."""
    counts = union_with_table_name(
        {
            table_name: df.groupBy(period.alias("busy")).count()
            for table_name, df in feeds.items()
        }
    )
    next_nonempty_period = lead("busy").over(
        Window.partitionBy("table_name").orderBy("busy")
    )
    return (
        counts.withColumn("through", coalesce(next_nonempty_period - 1, col("busy")))
        .withColumn("period", explode(sequence("busy", "through")))
        .selectExpr("table_name", "period", "if(period = busy, count, 0) AS row_count")
    )
