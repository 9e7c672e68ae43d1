"""Insert a batch of new orders, propagating the generated header IDs to their lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.rules import all_of, build_null_checks, verdict
from starloom.model.derived import ENTERED_LINES, ENTERED_ORDERS, get_quarantine_table
from starloom.operators.constraints import find_duplicate_keys
from starloom.operators.joins import lookup
from starloom.operators.keys import assign_keys
from starloom.plans.writes import quarantine
from starloom.session import run_concurrently
from starloom.sources.rows import conform_to_schema
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

REJECTED_HEADERS = get_quarantine_table(ENTERED_ORDERS)
REJECTED_ITEMS = get_quarantine_table(
    ENTERED_LINES.derive(ENTERED_LINES.name, ENTERED_ORDERS.field("batch_ref"))
)


def enter_orders(
    warehouse: Warehouse,
    headers: DataFrame,
    items: DataFrame,
    existing: Sequence[DataFrame] = (),
    current_time: datetime | None = None,
) -> None:
    """Append order headers and lines in one transaction, quarantining constraint violations.

    Args:
        headers: order headers, each with a `batch_ref` that is unique within the batch.
            Consecutive IDs are assigned in `batch_ref` order.
        items: order lines, joined to their headers on `batch_ref`.
        existing: other tables whose `order_id` values the new IDs must exceed.
    """
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        orders = assign_keys(
            headers.withColumns(
                verdict(build_null_checks(["batch_ref", "order_date"]))
            ),
            "order_id",
            ["batch_ref"],
            scratch,
            after=_get_max_order_id(transaction, existing),
            where=col("accepted"),
        ).rows
        new_orders = conform_to_schema(
            orders.filter("accepted"), ENTERED_ORDERS, current_time
        )
        lines = scratch.save(_validate_items(items, new_orders))
        run_concurrently(
            transaction.spark,
            lambda: transaction.append(ENTERED_ORDERS, new_orders),
            lambda: transaction.append(ENTERED_LINES, lines.filter("accepted")),
            lambda: quarantine(
                transaction, REJECTED_HEADERS, orders.filter("NOT accepted")
            ),
            lambda: quarantine(
                transaction, REJECTED_ITEMS, lines.filter("NOT accepted")
            ),
        )


def _get_max_order_id(warehouse: Warehouse, existing: Sequence[DataFrame]) -> int:
    max_ids = [df.agg(F.max("order_id")).first()[0] for df in existing]
    if warehouse.has_rows(ENTERED_ORDERS):
        max_ids.append(warehouse.last_key(ENTERED_ORDERS))
    return max((order_id for order_id in max_ids if order_id is not None), default=0)


def _validate_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order IDs and validate items. All complete items that share a line key are rejected."""
    null_checks = build_null_checks(["product_id", "quantity", "unit_price"])
    is_complete = all_of(~is_null for is_null in null_checks.values())
    line_key = ["batch_ref", "product_id"]
    duplicate_keys = find_duplicate_keys(items.filter(is_complete), line_key)
    lines = lookup(items, orders.select("batch_ref", "order_id"), "batch_ref")
    rules = {
        "order": col("order_id").isNull(),
        **null_checks,
        "repeated_product": is_complete & col("row_count").isNotNull(),
    }
    return lookup(lines, duplicate_keys, line_key).withColumns(verdict(rules))
