"""Fact table maintenance queries: data layout, statistics, archiving and key repair."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    substring_index,
    when,
)

from starloom.functions.dates import POS_CALENDAR
from starloom.functions.money import gross_amount
from starloom.maintenance import statistics
from starloom.maintenance.archive import archive_facts, read_with_archive
from starloom.maintenance.files import compact, partition_sizes
from starloom.maintenance.late_keys import (
    append_with_known_keys,
    repair_keys,
    restate_keys,
)
from starloom.maintenance.layout import compute_lookup_costs
from starloom.maintenance.upkeep import run_maintenance
from starloom.model.derived import (
    FACT_MOVEMENTS,
    FACT_ORDER_LINES,
    FACT_POS,
    FACT_POS_KEYED,
)
from starloom.model.star import CUSTOMER, FACT_INVENTORY, FACT_SALES, PRODUCT
from starloom.plans.dimensions import load_extracts
from starloom.plans.direct_load import TILL_DIMENSIONS
from starloom.plans.full_load import run_full_load
from starloom.plans.marts import write_partitioned_order_lines, load_receipts
from starloom.plans.run import LoadRun
from starloom.plans.sales import load_till_sales
from starloom.queries.schedule import FIRST_RUN_DAY, LAST_RUN_DAY
from starloom.reports.star import WarehouseStarSchema
from starloom.session import map_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.rows import union_with_table_name
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

FIRST_CUTOFF = date(2022, 1, 1)
SECOND_CUTOFF = date(2024, 1, 15)


def table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and return exact statistics for every column of the POS fact table."""
    warehouse = Warehouse.temporary(spark)
    load_receipts(warehouse, Extracts(spark, source_dir)["till_sales"])
    statistics.refresh_statistics(warehouse, FACT_POS)
    return warehouse.read(statistics.get_statistics_table(FACT_POS))


def table_size_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report row, file and byte counts per monthly partition of POS sales and stock movements."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    facts = {"till_sales": FACT_POS, "inventory_transactions": FACT_MOVEMENTS}
    with warehouse.transaction() as transaction:
        map_concurrently(
            spark,
            transaction.append,
            facts.values(),
            [extracts[name] for name in facts],
        )
    return union_with_table_name(
        {name: partition_sizes(warehouse, fact) for name, fact in facts.items()}
    )


def fact_partitioned_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write order lines by month, store and product, and summarize each monthly partition."""
    warehouse = Warehouse.temporary(spark)
    write_partitioned_order_lines(warehouse, Extracts(spark, source_dir))
    by_month = warehouse.read(FACT_ORDER_LINES).groupBy("year_month")
    return by_month.agg(
        count("*").alias("row_count"),
        count_distinct("product_id").alias("product_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum(gross_amount()).alias("gross_amount"),
    )


def star_key_skipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and compact both fact tables, then report rows scanned per ID with data skipping."""
    warehouse = Warehouse.temporary(spark)
    scratch = ScratchSpace(spark)
    run_full_load(Extracts(spark, source_dir), warehouse, LAST_RUN_DAY)
    quantity_columns = {FACT_SALES: "quantity", FACT_INVENTORY: "quantity_on_hand"}
    with warehouse.transaction() as transaction:
        map_concurrently(spark, partial(compact, transaction), quantity_columns)

    lookup_costs = {}
    for fact, quantity_column in quantity_columns.items():
        id_columns = [
            key.replace("_key", "_id") for key in fact.parents if key != "date_key"
        ]
        lookup_costs[fact.name] = compute_lookup_costs(
            warehouse, fact, id_columns, quantity_column, scratch
        )
    dimension = substring_index("column_name", "_", 1).alias("dimension")
    return union_with_table_name(lookup_costs).select(
        "table_name", dimension, "id", "row_count", "total_quantity", "rows_to_read"
    )


def fact_late_key_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill POS sales keys for late-arriving customers and summarize outcomes by month."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_extracts(warehouse, extracts, [CUSTOMER])
    append_with_known_keys(warehouse, FACT_POS_KEYED, extracts["till_sales"], CUSTOMER)
    repair_keys(warehouse, FACT_POS_KEYED, CUSTOMER)
    outcome = (
        when(isnull("customer_id"), "anonymous")
        .when(isnull("customer_key"), "unknown")
        .when(col("key_repaired"), "repaired")
        .otherwise("kept")
    )
    by_month_and_outcome = warehouse.read(FACT_POS_KEYED).groupBy(
        "year_month", outcome.alias("outcome")
    )
    return by_month_and_outcome.agg(
        count("*").alias("fact_rows"),
        count("customer_key").alias("keyed_rows"),
        F.sum("sales_amount").alias("total_sales"),
    )


def fact_keys_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-key backfilled POS sales to the product version valid at the time of sale."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run = LoadRun.start(warehouse, LAST_RUN_DAY, calendar=POS_CALENDAR)
    load_extracts(warehouse, extracts, TILL_DIMENSIONS)
    load_till_sales(warehouse, extracts["till_sales"], run)
    restate_keys(warehouse, FACT_SALES, PRODUCT)
    sales = WarehouseStarSchema(warehouse).sales(PRODUCT)
    return sales.select(
        "transaction_id", "product_id", "product.version", "sales_amount"
    )


def fact_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and archive POS sales twice, then summarize them by storage tier and month."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_receipts(warehouse, extracts.up_to(FIRST_RUN_DAY)["till_sales"])
    archive_facts(warehouse, FACT_POS, FIRST_CUTOFF)
    load_receipts(warehouse, extracts["till_sales"])
    archive_facts(warehouse, FACT_POS, SECOND_CUTOFF)
    by_tier_and_month = read_with_archive(warehouse, FACT_POS).groupBy(
        "tier", "year_month"
    )
    return by_tier_and_month.agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("receipts"),
        F.sum("sales_amount").alias("total_sales"),
    )


def warehouse_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive, compact, profile and validate the POS facts, and return the validation report."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    load_receipts(warehouse, extracts["till_sales"])
    parents = {column: extracts[parent] for column, parent in FACT_POS.parents.items()}
    return run_maintenance(warehouse, FIRST_CUTOFF, FACT_POS, parents)
