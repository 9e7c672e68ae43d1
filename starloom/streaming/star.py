"""Stateless streaming loads of the star schema that run the batch plans on each micro-batch.

The checkpoint tracks processed files, so unlike a date high-water mark it never misses late rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.model.table import Dimension
from starloom.plans.dimensions import load_extracts
from starloom.plans.inventory import add_movements
from starloom.plans.run import LoadRun
from starloom.plans.sales import IncrementalStrategy, load_order_sales
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Transaction
from starloom.streaming.runner import Feed


def stream_order_sales(feed: Feed, extracts: Extracts, run: LoadRun) -> StreamingQuery:
    """Append incoming order lines that are not yet in the fact table, using the stored dimensions.

    Orders are re-read from `extracts` for each micro-batch.
    """

    def load_batch(transaction: Transaction, lines_df: DataFrame) -> None:
        load_order_sales(
            transaction,
            extracts["store_orders"],
            lines_df,
            run,
            IncrementalStrategy.NEW_LINES,
        )

    return feed.start("fact_sales", feed.read("order_details"), load_batch)


def stream_inventory(feed: Feed, run: LoadRun) -> StreamingQuery:
    """Add incoming stock movements to the daily inventory fact, however late they arrive."""

    def load_batch(transaction: Transaction, movements_df: DataFrame) -> None:
        add_movements(transaction, movements_df, run)

    return feed.start("fact_inventory", feed.read("inventory_transactions"), load_batch)


def stream_dimension(
    feed: Feed, extracts: Extracts, dimension: Dimension
) -> StreamingQuery:
    """Merge incoming extracts into an SCD Type 2 dimension. Batches out of date order fail the query.

    `extracts` supplies the static lookup tables, such as product categories.
    """

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        load_extracts(
            transaction,
            extracts.with_frames(**{dimension.source: batch_df}),
            [dimension],
        )

    return feed.start(dimension.source, feed.read(dimension.source), load_batch)
