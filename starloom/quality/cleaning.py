"""Clean source rows and quarantine invalid ones with all their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, trim

from starloom.functions.dates import ORDER_CALENDAR, Period
from starloom.functions.money import gross_amount
from starloom.functions.rules import verdict
from starloom.functions.text import ascii_upper
from starloom.model.derived import CLEAN_MOVEMENTS, REJECTED_SALES, get_quarantine_table
from starloom.model.star import PRODUCT, STORE
from starloom.operators.members import (
    MemberProvider,
    join_dimensions,
    members_from_extracts,
)
from starloom.operators.sales import resolve_orders
from starloom.plans.run import LoadRun
from starloom.plans.writes import quarantine
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

REJECTED_MOVEMENTS = get_quarantine_table(CLEAN_MOVEMENTS)


def validate_movements(
    movements: DataFrame, members: MemberProvider, calendar: Period = ORDER_CALENDAR
) -> DataFrame:
    """Validate movements, adding `accepted`, `reasons` and a trimmed, uppercase `clean_type`."""
    rules = {
        "type": ~col("clean_type").isin("IN", "OUT").eqNullSafe(True),
        "quantity": ~(col("quantity") > 0).eqNullSafe(True),
        "date": ~calendar.covers("transaction_date"),
        "product": isnull("product_key"),
        "store": isnull("store_key"),
    }
    return (
        join_dimensions(movements, members, PRODUCT, STORE)
        .withColumn("clean_type", ascii_upper(trim("transaction_type")))
        .withColumns(verdict(rules))
        .select(*movements.columns, "clean_type", "accepted", "reasons")
    )


def write_movements(warehouse: Warehouse, validated: DataFrame) -> None:
    """Write accepted movements (cleaned) and rejected movements (unchanged) in one transaction."""
    cleaned = validated.filter("accepted").withColumn(
        "transaction_type", col("clean_type")
    )
    with warehouse.transaction() as transaction:
        run_concurrently(
            transaction.spark,
            lambda: transaction.overwrite(CLEAN_MOVEMENTS, cleaned),
            lambda: transaction.overwrite(
                REJECTED_MOVEMENTS, validated.filter("NOT accepted")
            ),
        )


def quarantine_unloadable_lines(
    warehouse: Warehouse, extracts: Extracts, run: LoadRun
) -> int:
    """Quarantine the order lines that the sales load would reject, without loading any facts."""
    sales = resolve_orders(
        extracts["store_orders"],
        extracts["order_details"],
        members_from_extracts(extracts),
        run.calendar,
        run.rates,
    )
    rejected = sales.filter("NOT accepted").withColumns(
        {"gross_amount": gross_amount(), "load_run": lit(run.number)}
    )
    return quarantine(warehouse, REJECTED_SALES, rejected)
