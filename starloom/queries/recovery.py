"""Recovery scenarios that inject a load failure, retry, and report the data visible to readers."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from starloom.model.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_INVENTORY,
    FACT_SALES,
)
from starloom.operators.constraints import flag_orphans
from starloom.plans.direct_load import run_direct_load
from starloom.plans.full_load import run_full_load, run_late_lines_load
from starloom.plans.integrity import read_parent_tables, verify_references
from starloom.plans.run import Step, StepListener
from starloom.queries.schedule import FIRST_RUN_DAY, LAST_RUN_DAY
from starloom.reports.views import publish_views_on_commit
from starloom.session import map_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.rows import union_with_table_name, union_all
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

MIDPOINT_DAY = date(2023, 1, 1)

YEARLY_QUANTITIES_SQL = """
    SELECT 'vw_sales_analysis' AS view_name, year, sum(total_quantity) AS total_quantity
    FROM vw_sales_analysis GROUP BY ALL
    UNION ALL
    SELECT 'vw_daily_sales', year(full_date), sum(quantity) FROM vw_daily_sales GROUP BY ALL
    UNION ALL
    SELECT 'vw_inventory_status', year(full_date), sum(quantity_on_hand)
    FROM vw_inventory_status GROUP BY ALL
"""


class InjectedFailure(Exception):
    """Raised to abort a load at a chosen step."""


def fail_after(name: str) -> StepListener:
    def listener(step: Step) -> None:
        if step.step == name:
            raise InjectedFailure(name)

    return listener


def etl_full_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fail a full load after writing half its sales, restart it, and audit the facts by month."""
    extracts = Extracts(spark, source_dir)
    warehouse_root = Warehouse.temporary(spark).root
    with suppress(InjectedFailure):
        failure_options = {
            "on_step": fail_after(f"fact_sales before {MIDPOINT_DAY}"),
            "count_reads": False,
        }
        run_full_load(
            extracts,
            Warehouse(spark, warehouse_root),
            LAST_RUN_DAY,
            [MIDPOINT_DAY],
            **failure_options,
        )

    warehouse = Warehouse(spark, warehouse_root)
    run_full_load(extracts, warehouse, LAST_RUN_DAY)
    sales = flag_orphans(
        warehouse.read(FACT_SALES), read_parent_tables(warehouse, FACT_SALES)
    )
    # flag_orphans already checked every sales foreign key, so only flagged rows can fail.
    rows_to_verify = {
        FACT_SALES: sales.filter("is_orphan"),
        FACT_INVENTORY: warehouse.read(FACT_INVENTORY),
    }
    map_concurrently(
        spark,
        partial(verify_references, warehouse),
        rows_to_verify.keys(),
        rows_to_verify.values(),
    )
    return sales.groupBy("year_month").agg(
        count("*").alias("fact_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
        count_distinct("sales_key").alias("distinct_keys"),
        count_if("is_orphan").alias("dangling_rows"),
    )


def etl_all_or_nothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts visible to a new reader after a rebuild, a failed rebuild and a retry."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)

    def count_visible_rows(run_label: str) -> DataFrame:
        snapshot = Warehouse(spark, warehouse.root).snapshot()
        counts = {
            table.name: snapshot.read(table).agg(count("*").alias("row_count"))
            for table in (DIM_PRODUCT, DIM_CUSTOMER, DIM_STORE, FACT_SALES)
        }
        return union_with_table_name(counts).select(lit(run_label).alias("run"), "*")

    run_direct_load(
        extracts.up_to(FIRST_RUN_DAY), warehouse, FIRST_RUN_DAY, rebuild=True
    )
    initial_counts = count_visible_rows("first")
    with suppress(InjectedFailure):
        failure_listener = fail_after("dimensions")
        run_direct_load(
            extracts, warehouse, LAST_RUN_DAY, rebuild=True, on_step=failure_listener
        )
    counts_after_failure = count_visible_rows("failed")
    run_direct_load(extracts, warehouse, LAST_RUN_DAY, rebuild=True)
    return union_all(
        [initial_counts, counts_after_failure, count_visible_rows("retry")]
    )


def views_follow_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture view totals before, during and after a failed load, then after retry and backfill."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    scratch, snapshots = ScratchSpace(spark), []

    def capture_view_totals(phase: str) -> None:
        totals = spark.sql(YEARLY_QUANTITIES_SQL).select(
            lit(phase).alias("moment"), "*"
        )
        snapshots.append(scratch.save(totals))

    publish_views_on_commit(warehouse)
    run_full_load(extracts.up_to(FIRST_RUN_DAY), warehouse, FIRST_RUN_DAY)
    capture_view_totals("first")
    with suppress(InjectedFailure), warehouse.transaction() as transaction:
        run_full_load(extracts, transaction, LAST_RUN_DAY)
        capture_view_totals("open")
        raise InjectedFailure
    capture_view_totals("failed")
    run_full_load(extracts, warehouse, LAST_RUN_DAY)
    capture_view_totals("second")
    run_late_lines_load(extracts, warehouse, LAST_RUN_DAY)
    capture_view_totals("backfilled")
    return union_all(snapshots)
