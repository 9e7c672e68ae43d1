"""Data mart facts and summaries, keyed by source ID and stored alongside the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, year

from starloom.functions.dates import ORDER_CALENDAR, Period
from starloom.functions.money import STANDARD_RATES, Rates
from starloom.model.derived import (
    FACT_CHANNEL_SALES,
    FACT_ORDER_LINES,
    FACT_POS,
    YEARLY_SALES,
    YEARLY_SALES_LAST_DAY,
)
from starloom.operators.joins import lookup, anti_join
from starloom.operators.merge import merge_increments
from starloom.operators.sales import (
    conform_orders,
    conform_till,
    conform_web,
    deduplicate_lines,
    sales_aggregates,
)
from starloom.plans.arrivals import filter_since_watermark
from starloom.plans.writes import replace_table
from starloom.sources.extracts import Extracts
from starloom.sources.rows import conform_to_schema, union_all
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

_SUMMARY_WATERMARK_NAME = f"{YEARLY_SALES.name}.extract_date"


def load_receipts(warehouse: Warehouse, pos_sales: DataFrame) -> int:
    """Append POS rows unchanged, skipping receipts already in the live table or its archive."""
    with warehouse.transaction() as transaction:
        existing = transaction.read_with_archive(FACT_POS)
        return transaction.append(
            FACT_POS, anti_join(pos_sales, existing, "transaction_id")
        )


def write_partitioned_order_lines(warehouse: Warehouse, extracts: Extracts) -> int:
    """Write order lines partitioned by month and sorted by store and product.

    This enables partition pruning for date filters and row group skipping for store or product
    filters, in place of an index on each of those columns.
    """
    orders = extracts["store_orders"].drop("extract_date")
    lines = lookup(extracts["order_details"].distinct(), orders, "order_id", "inner")
    return replace_table(warehouse, FACT_ORDER_LINES, lines)


def load_channel_sales(
    warehouse: Warehouse,
    extracts: Extracts,
    calendar: Period = ORDER_CALENDAR,
    rates: Rates = STANDARD_RATES,
) -> int:
    """Rebuild the fact table for all three channels. Lines require only a date and sales amount."""
    lines = deduplicate_lines(
        extracts["order_details"], "unit_price", "quantity", "discount"
    )
    channels = (
        conform_orders(extracts["store_orders"], lines, rates),
        conform_web(extracts["web_orders"], extracts["web_order_items"], rates),
        conform_till(extracts["till_sales"]),
    )
    is_valid = calendar.covers("transaction_time") & isnotnull("sales_amount")
    sales = union_all(
        conform_to_schema(channel.filter(is_valid), FACT_CHANNEL_SALES)
        for channel in channels
    )
    return replace_table(warehouse, FACT_CHANNEL_SALES, sales)


def refresh_yearly_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Merge the sales that arrived since the last refresh into the yearly summary.

    The `extract_date` watermark is committed with the summary, so earlier facts are not reread or
    double-counted. The last day may have been incomplete, so its totals are also stored separately.
    If that day is redelivered, it must be delivered in full, and its new totals replace the old
    ones. Only year partitions that received sales are rewritten.
    """
    key = YEARLY_SALES.key
    min_max_aggs = {"first_extract": F.min, "last_extract": F.max}
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        new_sales = filter_since_watermark(transaction, _SUMMARY_WATERMARK_NAME, sales)
        daily_totals, metrics = scratch.save_measured(
            new_sales.withColumn("year", year("transaction_time"))
            .groupBy(*key, "extract_date")
            .agg(count("*").alias("line_count"), *sales_aggregates())
            .withColumns(dict.fromkeys(min_max_aggs, col("extract_date")))
            .drop("extract_date"),
            years=collect_set("year"),
            first_day=F.min("first_extract").cast("string"),
            last_day=F.max("last_extract").cast("string"),
        )
        if not metrics["years"]:
            return
        increments = daily_totals
        if metrics["first_day"] == transaction.mark(_SUMMARY_WATERMARK_NAME):
            previous_totals = transaction.read(YEARLY_SALES_LAST_DAY)
            previous_totals = previous_totals.filter(col("year").isin(metrics["years"]))
            additive_columns = [
                column
                for column in previous_totals.columns
                if column not in (*key, *min_max_aggs)
            ]
            increments = daily_totals.unionByName(
                previous_totals.withColumns({c: -col(c) for c in additive_columns})
            )
        existing = transaction.read(YEARLY_SALES, metrics["years"])
        merged = merge_increments(existing, increments, key, min_max_aggs).filter(
            "line_count > 0"
        )
        transaction.overwrite(YEARLY_SALES, merged, metrics["years"])
        last_day_totals = daily_totals.filter(
            f"last_extract = DATE '{metrics['last_day']}'"
        )
        transaction.overwrite(YEARLY_SALES_LAST_DAY, last_day_totals)
        transaction.set_mark(_SUMMARY_WATERMARK_NAME, metrics["last_day"])
