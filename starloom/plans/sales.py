"""Load the sales fact table from store orders, web orders and tills.

Loads are idempotent: each skips rows already in the fact table or its archive. Facts reference the
dimension versions that are current at load time, and those references are never updated.
"""

from collections.abc import Callable, Sequence
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, lit

from starloom.functions.money import gross_amount
from starloom.model.derived import UNRESOLVED_PARTITIONS, REJECTED_SALES
from starloom.model.source import ORDER_DETAILS
from starloom.model.star import FACT_SALES
from starloom.operators.constraints import find_duplicate_keys, require_none
from starloom.operators.joins import (
    found_in,
    lookup,
    anti_join,
    min_max,
    filter_to_batch_range,
)
from starloom.operators.keys import assign_keys
from starloom.operators.members import member_keys_from_warehouse
from starloom.operators.sales import (
    drop_derived_order_columns,
    complete_orders,
    resolve_orders,
    resolve_till,
    resolve_web,
)
from starloom.plans.arrivals import filter_since_watermark, take_arrivals
from starloom.plans.integrity import verify_references
from starloom.plans.run import LoadRun
from starloom.plans.writes import quarantine
from starloom.session import run_concurrently
from starloom.sources.rows import with_file_position
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Transaction, Warehouse

_TIERS = (FACT_SALES, FACT_SALES.archive)

# Source columns used to match a loaded line to its earlier quarantine record.
_LINE_KEY = ("channel", "product_id", "quantity", "unit_price")
_ORDER_LINE_KEY = (*_LINE_KEY, "order_id")
_TILL_LINE_KEY = (
    *_LINE_KEY,
    "transaction_id",
    "transaction_time",
    "customer_id",
    "store_id",
)


class IncrementalStrategy(Enum):
    """Determines which order lines an incremental load selects."""

    NEW_ORDERS = "all lines of orders that have no fact yet"
    NEW_LINES = "every line that has no fact yet"
    LATE_LINES = "lines without a fact whose order already has one"


def get_new_order_lines(
    warehouse: Warehouse, details: DataFrame, guard: IncrementalStrategy
) -> DataFrame:
    """Return the source lines that the next `load_new_order_sales` call will read."""
    return filter_since_watermark(warehouse, _watermark_name(guard), details)


def load_new_order_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    details: DataFrame,
    run: LoadRun,
    guard: IncrementalStrategy = IncrementalStrategy.NEW_ORDERS,
    verify: bool = False,
) -> int:
    """Run `load_order_sales` on lines that arrived since this strategy's watermark, and retry all
    unresolved rejected lines regardless of age."""
    with warehouse.transaction() as transaction:
        is_first_load = not transaction.has_rows(*_TIERS)
        from_start = not transaction.mark(_watermark_name(guard))
        with take_arrivals(transaction, _watermark_name(guard), details) as new_lines:
            lines = new_lines.select(ORDER_DETAILS.columns)
            if transaction.has_rows(REJECTED_SALES):
                quarantined = transaction.read(
                    REJECTED_SALES, UNRESOLVED_PARTITIONS
                ).filter("channel = 'order'")
                lines = lines.union(quarantined.select(ORDER_DETAILS.columns))
            rows_written = load_order_sales(
                transaction, orders, lines, run, guard, verify, from_start
            )
        if is_first_load and (watermark := transaction.mark(_watermark_name(guard))):
            # A load into an empty fact table skips nothing, so the backfill can start from here.
            transaction.set_mark(
                _watermark_name(IncrementalStrategy.LATE_LINES), watermark
            )
        return rows_written


def load_order_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    details: DataFrame,
    run: LoadRun,
    guard: IncrementalStrategy = IncrementalStrategy.NEW_ORDERS,
    verify: bool = False,
    from_start: bool = False,
) -> int:
    """Append order lines. With `verify`, first check key uniqueness and referential integrity.

    Set `from_start` when `details` is the full source rather than a batch, as in a restart.
    Materializing it would not reduce reads, so already loaded orders are flagged up front instead.
    """
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark, dense=True
    ) as scratch:
        is_incremental = (
            transaction.has_rows(*_TIERS) or guard is IncrementalStrategy.LATE_LINES
        )
        if is_incremental and from_start and guard is IncrementalStrategy.NEW_ORDERS:
            _, orders = _save_with_orders(
                details.select("order_id").distinct(), orders, scratch
            )
            orders = _flag_loaded(transaction, orders)
        elif is_incremental:
            details, orders = _save_with_orders(details, orders, scratch)
        sales = resolve_orders(
            orders,
            details,
            member_keys_from_warehouse(transaction),
            run.calendar,
            run.rates,
        )
        sales, add_derived_columns = drop_derived_order_columns(sales), partial(
            complete_orders, rates=run.rates
        )
        if is_incremental:
            sales = _apply_incremental_strategy(
                transaction, _select_stored_columns(sales, "has_fact"), guard, scratch
            )
        return _append_and_quarantine(
            transaction,
            sales,
            run,
            ORDER_DETAILS.key,
            _ORDER_LINE_KEY,
            verify,
            add_derived_columns,
        )


def load_web_sales(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, run: LoadRun
) -> int:
    """Append the items of web orders not yet loaded. Web facts have no store or employee key."""
    with warehouse.transaction() as transaction:
        existing_facts = _read_candidate_facts(transaction, "web", items, "order_id")
        items = anti_join(with_file_position(items), existing_facts, "order_id")
        sales = resolve_web(
            orders,
            items,
            member_keys_from_warehouse(transaction),
            run.calendar,
            run.rates,
        )
        sort_columns = ("order_id", "product_id", "file_position")
        return _append_and_quarantine(
            transaction, sales, run, sort_columns, _ORDER_LINE_KEY
        )


def load_till_sales(warehouse: Warehouse, scans: DataFrame, run: LoadRun) -> int:
    """Append the lines of receipts not yet loaded, using the amounts posted by the till."""
    with warehouse.transaction() as transaction:
        existing_facts = _read_candidate_facts(
            transaction, "till", scans, "transaction_id"
        )
        scans = anti_join(with_file_position(scans), existing_facts, "transaction_id")
        sales = resolve_till(
            scans, member_keys_from_warehouse(transaction), run.calendar
        )
        return _append_and_quarantine(
            transaction,
            sales,
            run,
            ("transaction_time", "file_position"),
            _TILL_LINE_KEY,
        )


def read_sales_facts(warehouse: Warehouse, channel: str) -> DataFrame:
    """Read a channel's facts, including archived rows. Order IDs are scoped to their channel."""
    return warehouse.read_with_archive(FACT_SALES).filter(col("channel") == channel)


def _watermark_name(guard: IncrementalStrategy) -> str:
    return f"{FACT_SALES.name}.{ORDER_DETAILS.name}.{guard.name.lower()}"


def _save_with_orders(
    lines: DataFrame, orders: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Materialize the lines and return them along with the orders they reference."""
    saved_lines, metrics = scratch.save_measured(lines, span=min_max("order_id"))
    orders_in_range = filter_to_batch_range(
        orders, saved_lines, "order_id", metrics["span"]
    )
    return saved_lines, found_in(orders_in_range, saved_lines, "order_id")


def _flag_loaded(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add `has_fact`: true if the order already has a fact row, otherwise null."""
    loaded_order_ids = (
        read_sales_facts(warehouse, "order").select("order_id").distinct()
    )
    return lookup(
        orders,
        loaded_order_ids.withColumn("has_fact", lit(True)),
        "order_id",
        hot_keys=False,
    )


def _apply_incremental_strategy(
    warehouse: Warehouse,
    sales: DataFrame,
    guard: IncrementalStrategy,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return all rejected order lines plus the accepted lines selected by the strategy.

    Order dates never change, so only the month partitions of accepted lines need to be read. The
    comparison uses keys only; full rows are then joined to the materialized result, which is
    usually small. No comparison is needed if the lines already have a `has_fact` column.
    """
    if "has_fact" in sales.columns:
        return sales.filter("has_fact IS NULL OR NOT accepted")

    accepted_months = expr("collect_set(if(accepted, year_month, NULL))")
    sales, metrics = scratch.save_measured(sales, months=accepted_months)
    existing_facts = warehouse.read_with_archive(FACT_SALES, metrics["months"]).filter(
        "channel = 'order'"
    )
    accepted = sales.filter("accepted")
    line_key = ORDER_DETAILS.key
    if guard is IncrementalStrategy.LATE_LINES:
        new_keys = lookup(
            accepted.select(*line_key),
            existing_facts,
            line_key,
            "left_anti",
            hot_keys=False,
        )
        late_keys = scratch.save(found_in(new_keys, existing_facts, "order_id"))
        return found_in(accepted, late_keys, line_key).union(
            sales.filter("NOT accepted")
        )
    if guard is IncrementalStrategy.NEW_LINES:
        # Put the batch on the right so Spark can broadcast it if small and not shuffle fact keys.
        existing_keys = lookup(
            existing_facts.select(*line_key),
            accepted,
            line_key,
            "left_semi",
            hot_keys=False,
        )
        return lookup(
            sales,
            scratch.save(existing_keys),
            line_key,
            "left_anti",
            where=col("accepted"),
        )

    orders = accepted.select("order_id", "year_month").distinct()
    existing_orders, metrics = scratch.save_measured(
        found_in(orders, existing_facts, "order_id"), months=collect_set("year_month")
    )
    if not metrics["months"]:
        return sales
    may_be_loaded = col("accepted") & col("year_month").isin(metrics["months"])
    return anti_join(sales.filter(may_be_loaded), existing_orders, "order_id").union(
        sales.filter(~may_be_loaded)
    )


def _select_stored_columns(sales: DataFrame, *also: str) -> DataFrame:
    columns_to_keep = {*FACT_SALES.columns, *REJECTED_SALES.columns, *also, "accepted"}
    return sales.drop(*set(sales.columns) - columns_to_keep)


def _read_candidate_facts(
    warehouse: Warehouse, channel: str, offered: DataFrame, join_key: str
) -> DataFrame:
    """Read the existing facts that could match the incoming batch (`offered`) on `join_key`."""
    existing_facts = read_sales_facts(warehouse, channel)
    if warehouse.has_rows(FACT_SALES, FACT_SALES.archive):
        return filter_to_batch_range(existing_facts, offered, join_key)
    return existing_facts


def _append_and_quarantine(
    transaction: Transaction,
    sales: DataFrame,
    run: LoadRun,
    order: Sequence[str],
    match_keys: Sequence[str],
    verify: bool = False,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> int:
    """Append accepted lines with surrogate keys and quarantine the rest, running the joins once.

    The sort used for key assignment also clusters lines by month, so the write needs no shuffle.
    `add_derived_columns` adds the columns that were excluded from that sort.
    """
    with ScratchSpace(transaction.spark, dense=True) as scratch:
        keyed = assign_keys(
            _select_stored_columns(sales, *order),
            "sales_key",
            ["year_month", *order],
            scratch,
            after=transaction.last_key(FACT_SALES),
            where=col("accepted"),
        ).rows.withColumn("load_run", lit(run.number))
        accepted = add_derived_columns(keyed.filter("accepted"))
        rejected = add_derived_columns(keyed.filter("NOT accepted")).withColumn(
            "gross_amount", gross_amount()
        )
        if verify:
            run_concurrently(
                transaction.spark,
                lambda: require_none(
                    find_duplicate_keys(accepted, order), "order lines conflict"
                ),
                lambda: verify_references(transaction, FACT_SALES, accepted),
            )

        def update_quarantine() -> None:
            _mark_resolved(transaction, accepted, match_keys, run, scratch)
            quarantine(transaction, REJECTED_SALES, rejected)

        append_facts = partial(transaction.append, FACT_SALES, accepted, arranged=True)
        return run_concurrently(transaction.spark, append_facts, update_quarantine)[0]


def _mark_resolved(
    transaction: Transaction,
    loaded_lines: DataFrame,
    match_keys: Sequence[str],
    run: LoadRun,
    scratch: ScratchSpace,
) -> None:
    """Mark quarantined lines as resolved if this run loads them."""
    if not transaction.has_rows(REJECTED_SALES):
        return
    quarantined = transaction.read(REJECTED_SALES, UNRESOLVED_PARTITIONS)
    if "order_id" in match_keys:
        loaded_lines = filter_to_batch_range(loaded_lines, quarantined, "order_id")
    # Few loaded lines were ever quarantined, so filter first and deduplicate only those.
    retried = found_in(
        loaded_lines.select(*match_keys), quarantined, match_keys, nulls_match=True
    )
    retried, metrics = scratch.save_measured(retried, lines=count("*"))
    if metrics["lines"]:
        matched = found_in(quarantined, retried, match_keys, nulls_match=True)
        resolved = matched.withColumns(
            {"resolved": lit(True), "resolved_run": lit(run.number)}
        )
        unresolved = anti_join(quarantined, retried, match_keys, nulls_match=True)
        transaction.overwrite(
            REJECTED_SALES, unresolved.union(resolved), UNRESOLVED_PARTITIONS
        )
