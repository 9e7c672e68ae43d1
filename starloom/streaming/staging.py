"""Stream-stream join of web orders and their items, as an alternative to the staged extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import gross_amount
from starloom.model.source import WEB_ORDER_ITEMS, WEB_ORDERS
from starloom.model.table import GROSS, Field, Table
from starloom.sources.rows import with_file_position
from starloom.sources.warehouse import Transaction
from starloom.streaming.runner import Feed

SECONDS_PER_DAY = 86_400

PAIRED_ITEMS = Table(
    "stg_paired_items",
    (
        *WEB_ORDERS.optional("order_id", "customer_id", "order_date"),
        *WEB_ORDER_ITEMS.optional("product_id", "quantity", "unit_price"),
        Field("gross_amount", GROSS),
        Field("paired_on", "date", required=True),
    ),
)


def stream_paired_items(
    feed: Feed, days_apart: int = 90, lanes: int = 4
) -> StreamingQuery:
    """Append each item joined to its order, if the two arrive at most `days_apart` days apart.

    Batches must arrive in `extract_date` order. Watermarks then evict rows that can no longer
    match from the join state.

    Args:
        lanes: number of salt buckets that the items of a very large order are spread over, since
            streaming joins have no runtime skew handling. Each order is replicated once per
            bucket. The value must not change for the lifetime of a checkpoint.
    """
    spark = feed.stateful_session()
    orders_df = _with_event_time(feed.read("web_orders", spark), "order").withColumn(
        "lane", explode(sequence(lit(0), lit(lanes - 1)))
    )
    items_df = _with_event_time(
        with_file_position(feed.read("web_order_items", spark)), "item"
    ).select(
        col("order_id").alias("item_order_id"),
        pmod("file_position", lit(lanes)).cast("int").alias("item_lane"),
        "product_id",
        "quantity",
        "unit_price",
        "item_day",
        "item_time",
    )
    # The time range only bounds the state, with a day of slack for DST; datediff decides the match.
    max_time_gap = f"INTERVAL {days_apart + 1} DAYS"
    join_condition = expr(
        "order_id = item_order_id AND lane = item_lane"
        f" AND item_time >= order_time - {max_time_gap} AND item_time <= order_time + {max_time_gap}"
        f" AND abs(datediff(item_day, order_day)) <= {days_apart}"
    )
    joined_df = (
        orders_df.join(items_df, join_condition)
        .withColumn("gross_amount", gross_amount())
        .withColumn("paired_on", greatest("order_day", "item_day"))
        .select(PAIRED_ITEMS.columns)
    )

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(PAIRED_ITEMS, batch_df)

    return feed.start(PAIRED_ITEMS.name, joined_df, load_batch)


def _with_event_time(stream_df: DataFrame, prefix: str) -> DataFrame:
    """Add event time `<prefix>_time`, with a watermark that lets a day's rows span batches."""
    event_time = timestamp_seconds(
        unix_date("extract_date").cast("bigint") * SECONDS_PER_DAY
    )
    watermarked_df = stream_df.withColumn(f"{prefix}_time", event_time).withWatermark(
        f"{prefix}_time", "1 day"
    )
    return watermarked_df.withColumnRenamed("extract_date", f"{prefix}_day")
