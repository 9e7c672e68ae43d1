"""End-to-end ETL load queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, least, lit, when

from starloom.functions.dates import cast_to_date
from starloom.model.derived import (
    ALL_ORDERS,
    ENTERED_LINES,
    ENTERED_ORDERS,
    LOAD_AUDIT,
    REJECTED_SALES,
)
from starloom.model.star import CUSTOMER, FACT_SALES, PRODUCT, STAR_TABLES, STORE
from starloom.model.table import MONEY_TOTAL
from starloom.operators.joins import join_headers_to_lines, lookup
from starloom.plans.direct_load import run_direct_load
from starloom.plans.full_load import run_full_load
from starloom.plans.nightly_load import run_nightly_load
from starloom.plans.order_entry import enter_orders
from starloom.plans.run import Audit
from starloom.plans.staged_load import run_staged_load
from starloom.plans.writes import append_checked
from starloom.queries.schedule import (
    LAST_RUN_CLOCK,
    LAST_RUN_DAY,
    NIGHTLY_RUN_DAYS,
    build_two_run_inputs,
)
from starloom.reports.star import WarehouseStarSchema
from starloom.reports.views import sales_by_load_run
from starloom.sources.extracts import Extracts
from starloom.sources.rows import union_with_table_name
from starloom.sources.warehouse import Warehouse


def etl_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star schema into an empty warehouse and return row counts and totals per table."""
    warehouse = Warehouse.temporary(spark)
    run_full_load(Extracts(spark, source_dir), warehouse, LAST_RUN_DAY)
    measures = {
        "fact_sales": ("quantity", "sales_amount"),
        "fact_inventory": ("quantity_on_hand", "stock_value"),
    }

    def compute_totals(name: str) -> DataFrame:
        quantity, amount = measures.get(name, (lit(None), lit(None)))
        return warehouse.read(STAR_TABLES[name]).agg(
            count("*").alias("row_count"),
            F.sum(quantity).cast("bigint").alias("total_quantity"),
            F.sum(amount).cast(MONEY_TOTAL).alias("total_amount"),
        )

    return union_with_table_name({name: compute_totals(name) for name in STAR_TABLES})


def etl_full_next_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full load twice and aggregate sales by run and assigned dimension versions."""
    warehouse = Warehouse.temporary(spark)
    for extracts, day in build_two_run_inputs(Extracts(spark, source_dir)):
        run_full_load(extracts, warehouse, day)
    return sales_by_load_run(WarehouseStarSchema(warehouse))


def etl_nightly_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run four nightly loads and report when each order line was received and loaded."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    for day in NIGHTLY_RUN_DAYS:
        run_nightly_load(
            extracts if day == LAST_RUN_DAY else extracts.up_to(day), warehouse, day
        )

    line_key = ("order_id", "product_id")
    run_day = element_at(lit(list(NIGHTLY_RUN_DAYS)), col("load_run"))
    facts = WarehouseStarSchema(warehouse).sales(PRODUCT.showing("unit_price"))
    loaded_lines = facts.select(
        *line_key, run_day.alias("loaded_on"), "product.unit_price", "sales_amount"
    )
    rejected_lines = (
        warehouse.read(REJECTED_SALES)
        .groupBy(*line_key)
        .agg(F.min(run_day).alias("held_on"))
    )
    received_on = least("held_on", "loaded_on")
    loaded_on = col("loaded_on")
    state = when(loaded_on == received_on, "loaded").when(
        loaded_on > received_on, "resolved"
    )
    # The load verifies that each line has at most one fact row, so facts need no deduplication.
    return loaded_lines.join(rejected_lines, list(line_key), "full").select(
        *line_key,
        received_on.alias("received_on"),
        loaded_on,
        state.otherwise("held").alias("state"),
        col("unit_price").alias("list_price"),
        "sales_amount",
    )


def etl_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the staged web order load twice and return each fact with the run that inserted it."""
    warehouse = Warehouse.temporary(spark)
    for extracts, day in build_two_run_inputs(Extracts(spark, source_dir)):
        run_staged_load(extracts, warehouse, day)
    return warehouse.read(FACT_SALES).select(
        "load_run",
        "order_id",
        cast_to_date("transaction_time").alias("order_date"),
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "sales_amount",
        "profit_amount",
    )


def etl_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the duration and rows read, written and dropped per step of an initial staged load."""
    warehouse = Warehouse.temporary(spark)
    with Audit(warehouse) as audit:
        run_staged_load(
            Extracts(spark, source_dir), warehouse, LAST_RUN_DAY, on_step=audit.record
        )
    return warehouse.read(LOAD_AUDIT).drop("load_run", "run_day", "run_failed")


def star_direct_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load POS sales and return the facts with surrogate keys resolved to natural keys."""
    warehouse = Warehouse.temporary(spark)
    run_direct_load(Extracts(spark, source_dir), warehouse, LAST_RUN_DAY)
    facts = warehouse.read(FACT_SALES)
    for dimension in (PRODUCT, CUSTOMER, STORE):
        key_mapping = warehouse.read(dimension.table).select(
            dimension.key, dimension.id
        )
        facts = lookup(facts.drop(dimension.id), key_mapping, dimension.key)
    return facts.select(
        "sales_key",
        "date_key",
        "product_id",
        "customer_id",
        "store_id",
        "transaction_id",
        "transaction_time",
        "quantity",
        "unit_price",
        "discount_amount",
        "sales_amount",
        "profit_amount",
    )


def orders_with_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert web orders as new orders, assigning IDs above the order system's existing IDs."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    enter_orders(
        warehouse,
        extracts["web_orders"].selectExpr(
            "order_id AS batch_ref", "order_date", "extract_date"
        ),
        extracts["web_order_items"].withColumnRenamed("order_id", "batch_ref"),
        existing=[extracts["store_orders"], extracts["order_details"]],
    )
    lines = warehouse.read(ENTERED_LINES)
    orders = warehouse.read(ENTERED_ORDERS)
    return join_headers_to_lines(lines, orders, "order_id").select(
        "order_id",
        "product_id",
        "batch_ref",
        "order_date",
        "status",
        "quantity",
        "unit_price",
        "discount",
    )


def append_with_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append store and web orders to one table, using defaults for columns web orders lack."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as transaction:
        transaction.create(ALL_ORDERS)
    for origin, table in (("store", "store_orders"), ("web", "web_orders")):
        batch = extracts[table].withColumn("origin", lit(origin))
        append_checked(warehouse, ALL_ORDERS, batch, LAST_RUN_CLOCK)
    return warehouse.read(ALL_ORDERS)
