"""Supporting tables: staging, quarantine, audit, aggregates and facts that use natural keys."""

from starloom.model.source import (
    INVENTORY_TRANSACTIONS,
    ORDER_DETAILS,
    STORE_ORDERS,
    POS_SALES,
    WEB_ORDER_ITEMS,
    WEB_ORDERS,
)
from starloom.model.star import (
    FACT_INVENTORY,
    FACT_SALES,
    LOAD_RUN,
    REASONS,
    STOCK_GRAIN,
    STOCK_QUANTITIES,
    YEAR_MONTH,
)
from starloom.model.table import (
    GROSS,
    GROSS_TOTAL,
    ID,
    MONEY,
    MONEY_TOTAL,
    TIME,
    Field,
    Table,
    text,
)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for `table`, which stores raw rejected rows and their reasons."""
    return Table(f"{table.name}_rejected", (*table.optional(*table.columns), REASONS))


STG_ORDERS = Table("stg_orders", WEB_ORDERS.optional(*WEB_ORDERS.columns))
STG_ORDER_ITEMS = Table(
    "stg_order_items", WEB_ORDER_ITEMS.optional(*WEB_ORDER_ITEMS.columns)
)

# The run that loaded a previously rejected row, and the partition that holds unresolved rows.
RESOLVED_RUN = Field("resolved_run", "int")
UNRESOLVED_PARTITIONS = (False,)

REJECTED_SALES = Table(
    "fact_sales_rejected",
    (
        *FACT_SALES.optional(
            "channel", "order_id", "transaction_id", "transaction_time"
        ),
        *FACT_SALES.optional("product_id", "customer_id", "employee_id", "store_id"),
        *ORDER_DETAILS.optional("quantity", "unit_price", "discount", "extract_date"),
        Field("gross_amount", GROSS),
        *FACT_SALES.optional("discount_amount", "sales_amount", "profit_amount"),
        REASONS,
        LOAD_RUN,
        RESOLVED_RUN,
        Field("resolved", "boolean", required=True, default=False),
    ),
    partition="resolved",
)

REJECTED_INVENTORY = Table(
    "fact_inventory_rejected",
    (*FACT_INVENTORY.optional(*STOCK_GRAIN, *STOCK_QUANTITIES), REASONS, YEAR_MONTH),
    key=STOCK_GRAIN,
    partition="year_month",
    dated_by="full_date",
)
RESOLVED_INVENTORY = REJECTED_INVENTORY.derive(
    "fact_inventory_resolved", RESOLVED_RUN, key=(), partition=None
)

RECEIVED_ORDERS = STORE_ORDERS.derive("received_orders")

LOAD_AUDIT = Table(
    "load_audit",
    (
        LOAD_RUN,
        Field("run_day", "date", required=True),
        text("step", required=True),
        Field("rows_read", "bigint", required=True),
        Field("rows_written", "bigint", required=True),
        Field("rows_dropped", "bigint", required=True),
        Field("seconds", "double", required=True),
        Field("run_failed", "boolean", required=True),
    ),
)

ENTERED_ORDERS = STORE_ORDERS.derive(
    "entered_orders", Field("batch_ref", ID, required=True), generated_key="order_id"
)
ENTERED_LINES = ORDER_DETAILS.derive("entered_order_lines")

KEYED_LINES = Table(
    "keyed_lines",
    (
        *(ORDER_DETAILS.field(name) for name in ORDER_DETAILS.key),
        Field("batch", "int", required=True),
        FACT_SALES.field("sales_key"),
    ),
    key=ORDER_DETAILS.key,
    generated_key="sales_key",
)

ALL_ORDERS = Table(
    "all_orders",
    (
        text("origin"),
        *STORE_ORDERS.optional("order_id", "customer_id", "store_id"),
        *(STORE_ORDERS.field(name) for name in ("order_date", "status", "created_at")),
    ),
    key=("origin", "order_id"),
)

CLEAN_MOVEMENTS = INVENTORY_TRANSACTIONS.derive("clean_movements")

FACT_POS = POS_SALES.derive(
    "fact_till", YEAR_MONTH, partition="year_month", dated_by="transaction_time"
)
FACT_POS_KEYED = FACT_POS.derive(
    "fact_till_keyed",
    Field("customer_key", ID, parent="dim_customer"),
    Field("key_repaired", "boolean", required=True, default=False),
)
FACT_MOVEMENTS = INVENTORY_TRANSACTIONS.derive(
    "fact_movements", YEAR_MONTH, partition="year_month", dated_by="transaction_date"
)
FACT_ORDER_LINES = ORDER_DETAILS.derive(
    "fact_order_lines",
    *STORE_ORDERS.optional("order_date", "customer_id", "employee_id", "store_id"),
    YEAR_MONTH,
    partition="year_month",
    dated_by="order_date",
    clustered_by=("store_id", "product_id", "order_id"),
)

FACT_CHANNEL_SALES = Table(
    "fact_channel_sales",
    (
        *FACT_SALES.optional(
            "channel", "date_key", "order_id", "transaction_id", "product_id"
        ),
        *FACT_SALES.optional("quantity", "sales_amount", "profit_amount"),
        YEAR_MONTH,
    ),
    partition="year_month",
)

_SALES_TOTAL_FIELDS = (
    Field("total_quantity", "bigint", required=True),
    Field("total_sales", MONEY_TOTAL, required=True),
    Field("total_profit", MONEY_TOTAL, required=True),
)

YEARLY_SALES = Table(
    "yearly_sales",
    (
        Field("year", "int", required=True),
        Field("store_id", ID),
        Field("customer_id", ID),
        Field("line_count", "bigint", required=True),
        *_SALES_TOTAL_FIELDS,
        Field("first_extract", "date", required=True),
        Field("last_extract", "date", required=True),
    ),
    key=("year", "store_id", "customer_id"),
    partition="year",
)
YEARLY_SALES_LAST_DAY = YEARLY_SALES.derive("yearly_sales_last_day", partition=None)

HOURLY_SALES = Table(
    "hourly_sales",
    (
        Field("store_id", ID),
        Field("hour_start", TIME, required=True),
        Field("line_count", "bigint", required=True),
        Field("late_lines", "bigint", required=True),
        *_SALES_TOTAL_FIELDS,
        YEAR_MONTH,
    ),
    key=("year_month", "store_id", "hour_start"),
    partition="year_month",
)

STOCK_LEVELS = Table(
    "stock_levels",
    (
        Field("product_id", ID, required=True),
        Field("store_id", ID, required=True),
        Field("stock_level", "bigint", required=True),
        Field("movements", "bigint", required=True),
        Field("out_of_stock", "boolean", required=True),
        Field("last_movement", TIME, required=True),
        Field("last_transaction_id", ID, required=True),
    ),
    key=("product_id", "store_id"),
    partition="store_id",
)

MONTH_END_STOCK = Table(
    "month_end_stock",
    (
        Field("product_id", ID, required=True),
        Field("store_id", ID, required=True),
        Field("month_end", "date", required=True),
        Field("quantity_on_hand", "bigint", required=True),
        Field("list_price", MONEY),
        Field("stock_value", GROSS_TOTAL),
        YEAR_MONTH,
    ),
    key=("product_id", "store_id", "month_end"),
    partition="year_month",
    dated_by="month_end",
)
