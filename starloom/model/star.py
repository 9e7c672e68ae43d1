"""Star schema: a date dimension, four SCD Type 2 dimensions, and sales and inventory facts.

Facts store natural keys alongside surrogate keys, so load checks and reports that span an entity's
versions do not need a dimension join.
"""

from starloom.model.source import EXTRACT_DATE, LOCATION_FIELDS, PERSON_NAME_FIELDS
from starloom.model.table import (
    ID,
    MONEY,
    TIME,
    Dimension,
    EmployeeLink,
    Field,
    Table,
    text,
)

YEAR_MONTH = Field("year_month", "int")
LOAD_RUN = Field("load_run", "int", required=True)
REASONS = text("reasons", required=True)

# Dimension partitions that hold current versions. Expired versions are stored in partition -1.
CURRENT_PARTITIONS = range(2**31)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", ID, required=True),
        Field("full_date", "date", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        text("month_name", 10, required=True),
        Field("week", "int", required=True),
        Field("day", "int", required=True),
        Field("day_of_week", "int", required=True),
        text("day_name", 10, required=True),
        Field("is_weekend", "boolean", required=True),
        Field("is_holiday", "boolean", default=False),
    ),
    key=("date_key",),
)


def build_scd2_table(
    role: str, *attributes: Field, id_type: str = ID, keys_per_range: int = 1_000_000
) -> Table:
    """Build the table definition for an SCD Type 2 dimension.

    Expired versions go to a separate partition that loads only append to. Current versions are
    partitioned by surrogate key range, so a load rewrites only the ranges in which it expires or
    corrects a version.
    """
    key = f"{role}_key"
    fields = (
        Field(key, ID, required=True),
        Field(f"{role}_id", id_type, required=True),
        Field("version", "int", required=True),
        *attributes,
        Field("effective_date", "date", required=True),
        Field("expiry_date", "date", required=True),
        Field("is_current", "boolean", required=True),
        Field("overwrites", "bigint", required=True, default=0),
        EXTRACT_DATE,
        Field("key_range", "int"),
    )
    return Table(
        f"dim_{role}",
        fields,
        key=(key,),
        generated_key=key,
        partition="key_range",
        partition_from=f"if(is_current, {key} div {keys_per_range}, -1)",
    )


DIM_PRODUCT = build_scd2_table(
    "product",
    text("product_name", 100, required=True),
    text("category_name", 50, required=True),
    text("subcategory", 50),
    text("brand", 50),
    Field("unit_price", MONEY, required=True),
)

DIM_CUSTOMER = build_scd2_table(
    "customer",
    text("origin", required=True),
    *PERSON_NAME_FIELDS,
    text("email", 100),
    text("phone", 20),
    text("address", 200),
    *LOCATION_FIELDS,
)

DIM_EMPLOYEE = build_scd2_table(
    "employee",
    *PERSON_NAME_FIELDS,
    text("title", 50),
    Field("hire_date", "date", required=True),
    Field("reports_to", ID),
    Field("supervisor_key", ID, parent="dim_employee"),
    Field("supervisor_version", "int"),
)

DIM_STORE = build_scd2_table(
    "store",
    text("store_name", 100, required=True),
    text("manager", 100),
    Field("manager_id", ID),
    Field("manager_key", ID, parent="dim_employee"),
    Field("manager_version", "int"),
    text("address", 200),
    *LOCATION_FIELDS,
)

_LOCATION_COLUMNS = tuple(field.name for field in LOCATION_FIELDS)

PRODUCT = Dimension(
    "product",
    DIM_PRODUCT,
    "products",
    tracked=("product_name", "category_name", "unit_price"),
)
CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    "customers",
    tracked=("first_name", "last_name", "email", "phone", *_LOCATION_COLUMNS),
    origin="retail",
)
WEB_CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    "web_customers",
    tracked=("first_name", "last_name", "email"),
    origin="web",
)
EMPLOYEE = Dimension(
    "employee",
    DIM_EMPLOYEE,
    "employees",
    tracked=("first_name", "last_name", "title", "hire_date", "reports_to"),
    link=EmployeeLink("reports_to", "supervisor_key", "supervisor_version"),
)
STORE = Dimension(
    "store",
    DIM_STORE,
    "stores",
    tracked=("store_name", "manager_id", *_LOCATION_COLUMNS),
    link=EmployeeLink("manager_id", "manager_key", "manager_version"),
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sales_key", ID, required=True),
        Field("date_key", ID, required=True, parent="dim_date"),
        Field("product_key", ID, parent="dim_product"),
        Field("customer_key", ID, parent="dim_customer"),
        Field("employee_key", ID, parent="dim_employee"),
        Field("store_key", ID, parent="dim_store"),
        text("channel", required=True),
        Field("order_id", ID),
        text("transaction_id", 50),
        Field("transaction_time", TIME, required=True),
        Field("product_id", ID),
        Field("customer_id", ID),
        Field("employee_id", ID),
        Field("store_id", ID),
        Field("quantity", "int", required=True),
        Field("unit_price", MONEY, required=True),
        Field("discount_amount", MONEY, required=True),
        Field("sales_amount", MONEY, required=True),
        Field("cost_amount", MONEY),
        Field("profit_amount", MONEY, required=True),
        EXTRACT_DATE,
        LOAD_RUN,
        YEAR_MONTH,
    ),
    key=("sales_key",),
    generated_key="sales_key",
    partition="year_month",
    dated_by="transaction_time",
    looked_up_by=("store_id", "product_id", "customer_id"),
    dense=True,
)

# Maps each source system to the sales channels that use its customer IDs.
CHANNELS_BY_ORIGIN = {"retail": ("order", "till"), "web": ("web",)}

STOCK_GRAIN = ("full_date", "product_id", "store_id")
STOCK_QUANTITIES = ("quantity_on_hand", "quantity_received", "quantity_sold")

FACT_INVENTORY = Table(
    "fact_inventory",
    (
        Field("inventory_key", ID, required=True),
        Field("date_key", ID, required=True, parent="dim_date"),
        Field("product_key", ID, required=True, parent="dim_product"),
        Field("store_key", ID, required=True, parent="dim_store"),
        Field("full_date", "date", required=True),
        Field("product_id", ID, required=True),
        Field("store_id", ID, required=True),
        *(Field(name, "bigint", required=True) for name in STOCK_QUANTITIES),
        Field("quantity_on_order", "bigint", required=True, default=0),
        Field("stock_value", MONEY, required=True),
        Field("first_run", "int", required=True),
        LOAD_RUN,
        YEAR_MONTH,
    ),
    key=STOCK_GRAIN,
    generated_key="inventory_key",
    partition="year_month",
    dated_by="full_date",
    looked_up_by=("store_id", "product_id"),
)

STAR_TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        DIM_PRODUCT,
        DIM_CUSTOMER,
        DIM_EMPLOYEE,
        DIM_STORE,
        FACT_SALES,
        FACT_INVENTORY,
    )
}
