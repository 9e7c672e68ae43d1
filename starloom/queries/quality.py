"""Data quality queries: constraint checks, quarantine, reconciliation and feed monitoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import ORDER_CALENDAR
from starloom.model.derived import REJECTED_SALES
from starloom.operators.members import members_from_extracts
from starloom.operators.sales import deduplicate_lines
from starloom.plans.full_load import run_order_load
from starloom.plans.run import LoadRun
from starloom.plans.sales import read_sales_facts
from starloom.quality import checks, cleaning, feeds, reconcile
from starloom.queries.schedule import LAST_RUN_DAY
from starloom.sources.extracts import Extracts
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find nulls in the source columns required by the star schema."""
    return _findings(spark, source_dir, checks.not_null)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find order lines and web order items that violate the (order, product) primary key."""
    return _findings(spark, source_dir, checks.primary_key)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find email addresses shared by multiple customers."""
    return _findings(spark, source_dir, checks.unique)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row across all source tables."""
    return _findings(spark, source_dir, checks.foreign_keys)


def check_self_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find employee records that arrived before their supervisor's record."""
    return _findings(spark, source_dir, checks.supervisors)


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find values that exceed the star schema's declared string lengths or money type bounds."""
    return _findings(spark, source_dir, checks.type_bounds)


def clean_and_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stock movement with its normalized type and any quarantine reasons."""
    extracts = Extracts(spark, source_dir)
    validated_movements = ScratchSpace(spark).save(
        cleaning.validate_movements(
            extracts["inventory_transactions"], members_from_extracts(extracts)
        )
    )
    cleaning.write_movements(Warehouse.temporary(spark), validated_movements)
    return validated_movements.select(
        "transaction_id", "clean_type", "accepted", "reasons"
    )


def fact_sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines rejected by the sales load, with rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    run = LoadRun.start(warehouse, LAST_RUN_DAY)
    cleaning.quarantine_unloadable_lines(warehouse, Extracts(spark, source_dir), run)
    rejected_lines = warehouse.read(REJECTED_SALES)
    return rejected_lines.select("order_id", "product_id", "gross_amount", "reasons")


def reconcile_source_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source order lines against the loaded sales fact table by day."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run_order_load(extracts, warehouse, LAST_RUN_DAY)
    return reconcile.compare_source_to_fact(
        extracts["store_orders"],
        extracts["order_details"],
        read_sales_facts(warehouse, "order"),
    )


def reconcile_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find web orders whose header total does not match the sum of their items."""
    extracts = Extracts(spark, source_dir)
    return reconcile.compare_order_totals(
        extracts["web_orders"], extracts["web_order_items"]
    )


def reconcile_stock_to_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find mismatches between issued stock and the corresponding order lines."""
    extracts = Extracts(spark, source_dir)
    return reconcile.compare_stock_to_orders(
        extracts["store_orders"],
        extracts["order_details"],
        extracts["inventory_transactions"],
    )


def orders_behind_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving web orders that a nightly watermark-based extract would never pick up."""
    orders = Extracts(spark, source_dir)["web_orders"]
    return feeds.find_orders_behind_watermark(
        orders.filter(ORDER_CALENDAR.covers("order_date"))
    )


def fact_growth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-over-month growth for the large tables."""
    extracts = Extracts(spark, source_dir)
    return feeds.monthly_growth(
        {
            "order_details": deduplicate_lines(
                extracts["order_details"], "extract_date"
            ),
            "inventory_transactions": extracts["inventory_transactions"],
            "till_sales": extracts["till_sales"],
        }
    )


def load_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find days on which a feed's row count was abnormally low or high."""
    extracts = Extracts(spark, source_dir)
    tables = (
        "order_details",
        "inventory_transactions",
        "web_order_items",
        "till_sales",
    )
    return feeds.find_volume_anomalies({name: extracts[name] for name in tables})


def _findings(
    spark: SparkSession, source_dir: str, check: Callable[[Extracts], checks.Check]
) -> DataFrame:
    return checks.run_check(
        Warehouse.temporary(spark), check(Extracts(spark, source_dir))
    ).findings
