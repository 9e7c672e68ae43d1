"""Inventory reports: month-end levels, stockouts, turnover, ageing, and supply versus demand."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    element_at,
    explode,
    get,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    make_date,
    max_by,
    nvl,
    sequence,
    sort_array,
    try_divide,
    when,
)

from starloom.functions.dates import (
    ORDER_CALENDAR,
    Period,
    cast_to_date,
    month_index,
    month_start,
    year_month,
)
from starloom.functions.money import safe_ratio
from starloom.functions.ranks import count_below
from starloom.model.table import GROSS_TOTAL
from starloom.operators.joins import lookup, lookup_as_of
from starloom.operators.sales import deduplicate_lines
from starloom.operators.stock import (
    STOCK_ITEM_KEY,
    aggregate_daily_movements,
    filter_complete_movements,
    quantity_for_type,
    running_balance,
    stock_item_window,
    signed_quantity,
)
from starloom.sources.scratch import ScratchSpace


def month_end_stock(
    movements: DataFrame,
    product_history: DataFrame,
    scratch: ScratchSpace,
    period: Period = ORDER_CALENDAR,
) -> DataFrame:
    """Compute month-end stock per product and store, valued at the price as of that date.

    Levels include movements before the period and are forward-filled over months with no movements.
    """
    first_month = month_index(lit(period.first))
    last_month = month_index(lit(period.last))
    month = col("month")
    item_window = stock_item_window("month")
    levels = (
        filter_complete_movements(movements)
        .withColumn("month", greatest(month_index("transaction_date"), first_month))
        .filter(month <= last_month)
        .groupBy(*STOCK_ITEM_KEY, month)
        .agg(F.sum(signed_quantity()).alias("net"))
        .withColumn("quantity_on_hand", F.sum("net").over(item_window))
        .withColumn("through", coalesce(lead(month).over(item_window) - 1, last_month))
        .withColumn("month", explode(sequence(month, "through")))
        .select(
            *STOCK_ITEM_KEY,
            last_day(month_start(month)).alias("month_end"),
            "quantity_on_hand",
        )
    )
    prices = product_history.selectExpr(
        "product_id", "extract_date AS effective_date", "unit_price AS list_price"
    )
    stock_value = (col("quantity_on_hand") * col("list_price")).cast(GROSS_TOTAL)
    priced = lookup_as_of(levels, prices, "product_id", "month_end", scratch)
    return priced.drop("effective_date").withColumn("stock_value", stock_value)


def stockout_spells(movements: DataFrame) -> DataFrame:
    """Find periods of consecutive days that closed out of stock, per product and store.

    Ongoing stockouts have a null `restocked_date`.
    """
    is_out_of_stock = col("closing_balance") <= 0
    item_window = stock_item_window()
    restocked_date = col("restocked_date")
    return (
        running_balance(movements)
        # Gaps and islands: the running count of in-stock days is constant within a stockout.
        .withColumn("spell", count_if(~is_out_of_stock).over(item_window))
        .withColumn("next_date", lead("full_date").over(item_window))
        .filter(is_out_of_stock)
        .groupBy(*STOCK_ITEM_KEY, "spell")
        .agg(
            F.min("full_date").alias("start_date"),
            max_by("next_date", "full_date").alias("restocked_date"),
            F.min("closing_balance").alias("lowest_level"),
        )
        .select(
            *STOCK_ITEM_KEY,
            "start_date",
            restocked_date,
            datediff(restocked_date, "start_date").alias("days_out"),
            "lowest_level",
        )
    )


def turnover(movements: DataFrame, period: Period = ORDER_CALENDAR) -> DataFrame:
    """Compute average stock, units sold, turnover and days of supply per product, store and year.

    Every day from the first movement is counted, with negative levels clamped to 0. Each level is
    weighted by its duration in days, which avoids generating rows for days with no movements.
    """
    item_window = stock_item_window()
    year = col("year")
    levels = aggregate_daily_movements(filter_complete_movements(movements)).select(
        "*",
        greatest(F.sum("quantity_on_hand").over(item_window), lit(0)).alias("level"),
        greatest("full_date", lit(period.first)).alias("since"),
        least(lead("full_date").over(item_window) - 1, lit(period.last)).alias(
            "through"
        ),
    )
    year_start, year_end = (
        make_date(year, lit(m), lit(d)) for m, d in ((1, 1), (12, 31))
    )
    duration_days = (
        datediff(least("through", year_end), greatest("since", year_start)) + 1
    )
    is_in_report_year = period.covers("full_date") & (F.year("full_date") == year)
    stock_days = F.sum(col("level").cast("decimal(19,0)") * duration_days).cast(
        "double"
    )
    units_sold = F.sum(when(is_in_report_year, col("quantity_sold")).otherwise(0))
    average_stock = stock_days / F.sum(duration_days)
    return (
        levels.filter("since <= through")
        .withColumn("year", explode(sequence(F.year("since"), F.year("through"))))
        .groupBy(*STOCK_ITEM_KEY, "year")
        .agg(
            F.sum(duration_days).cast("int").alias("tracked_days"),
            average_stock.alias("average_stock"),
            units_sold.alias("units_sold"),
            try_divide(units_sold, average_stock).alias("turnover"),
            when(units_sold > 0, stock_days / units_sold).alias("days_of_supply"),
        )
    )


def aged_lots(
    movements: DataFrame, as_of_date: date, scratch: ScratchSpace
) -> DataFrame:
    """Compute the remaining quantity and days held for each inventory lot, using FIFO.

    A lot is depleted once cumulative outflow reaches cumulative inflow up to and including that
    lot. Both running totals are computed on daily aggregates first, so no window partition holds
    more than one day's lots for a product and store.
    """
    change = col("change")
    changes = (
        filter_complete_movements(movements)
        .withColumns(
            {"day": cast_to_date("transaction_date"), "change": signed_quantity()}
        )
        .filter(col("day") <= lit(as_of_date))
    )
    item_window = stock_item_window("day")
    running_totals = scratch.save(
        changes.groupBy(*STOCK_ITEM_KEY, "day")
        .agg(
            F.sum(greatest(change, lit(0))).alias("put"),
            F.sum(greatest(-change, lit(0))).alias("taken"),
        )
        .select(
            *STOCK_ITEM_KEY,
            "day",
            (F.sum("put").over(item_window) - col("put")).alias("put_before"),
            F.sum("taken").over(item_window).alias("taken"),
        )
    )
    outflows = running_totals.groupBy(*STOCK_ITEM_KEY).agg(
        sort_array(collect_list("day")).alias("days"),
        sort_array(collect_list("taken")).alias("taken"),
    )
    intraday_window = Window.partitionBy(*STOCK_ITEM_KEY, "day").orderBy(
        "transaction_date", "transaction_id"
    )
    lots = lookup(
        changes.filter(change > 0),
        running_totals.drop("taken"),
        [*STOCK_ITEM_KEY, "day"],
        hot_keys=False,
    )
    lots = lots.withColumn(
        "put", col("put_before") + F.sum(change).over(intraday_window)
    )

    depletion_date = get("days", count_below(col("taken"), col("put")))
    remaining = greatest(least(col("put") - element_at("taken", -1), change), lit(0))
    return (
        lookup(lots, outflows, STOCK_ITEM_KEY)
        .select(
            "transaction_id",
            *STOCK_ITEM_KEY,
            col("day").alias("received_on"),
            change.alias("lot_quantity"),
            remaining.alias("remaining_quantity"),
            when(remaining == 0, greatest(depletion_date, "day")).alias("cleared_on"),
        )
        .withColumn(
            "days_held", datediff(nvl("cleared_on", lit(as_of_date)), "received_on")
        )
    )


def drill_across(
    orders: DataFrame,
    order_details: DataFrame,
    movements: DataFrame,
    products: DataFrame,
    period: Period = ORDER_CALENDAR,
) -> DataFrame:
    """Aggregate units ordered, received and issued per month, store and category.

    The two fact sources are unioned and summed rather than joined, which avoids join fan-out.
    """
    headers = orders.filter(period.covers("order_date")).select(
        "order_id", year_month("order_date").alias("year_month"), "store_id"
    )
    order_units = lookup(
        deduplicate_lines(order_details, "quantity"), headers, "order_id", "inner"
    ).select(
        "year_month",
        *STOCK_ITEM_KEY,
        col("quantity").alias("units_ordered"),
        lit(0).alias("units_received"),
        lit(0).alias("units_issued"),
    )
    movement_units = movements.filter(
        period.covers("transaction_date") & col("transaction_type").isin("IN", "OUT")
    ).select(
        year_month("transaction_date").alias("year_month"),
        *STOCK_ITEM_KEY,
        lit(0).alias("units_ordered"),
        quantity_for_type("IN").alias("units_received"),
        quantity_for_type("OUT").alias("units_issued"),
    )
    combined = order_units.unionByName(movement_units).filter(isnotnull("store_id"))
    measure_columns = ("units_ordered", "units_received", "units_issued")
    return (
        lookup(
            combined,
            products.select("product_id", "category_name"),
            "product_id",
            "inner",
        )
        .groupBy("year_month", "store_id", "category_name")
        .agg(*(F.sum(name).alias(name) for name in measure_columns))
        .withColumn(
            "sell_through", safe_ratio(col("units_issued"), col("units_received"))
        )
    )
