"""Schemas of the extracts from the order system, web shop and point-of-sale (POS) system.

`extract_date` is the date a row arrived in the warehouse. Master data extracts contain an entity's
full row for each day it was modified, so an entity has at most one distinct row per calendar day.
"""

from starloom.model.table import ID, MONEY, TIME, ComputedDefault, Field, Table, text

EXTRACT_DATE = Field("extract_date", "date", required=True)
CREATED_AT = Field("created_at", TIME, default=ComputedDefault.RUN_CLOCK)
PERSON_NAME_FIELDS = (
    text("first_name", 50, required=True),
    text("last_name", 50, required=True),
)
LOCATION_FIELDS = (
    text("city", 50),
    text("state", 50),
    text("country", 50),
    text("postal_code", 20),
)

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", ID, required=True),
        text("category_name", 50, required=True),
        text("description"),
    ),
    key=("category_id",),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID, required=True),
        text("product_name", 100, required=True),
        Field("category_id", ID, parent="categories"),
        Field("supplier_id", ID),
        Field("unit_price", MONEY, required=True),
        Field("units_in_stock", "int", required=True),
        Field("discontinued", "boolean", default=False),
        CREATED_AT,
        EXTRACT_DATE,
    ),
    key=("product_id", "extract_date"),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID, required=True),
        *PERSON_NAME_FIELDS,
        text("email", 100),
        text("phone", 20),
        text("address"),
        *LOCATION_FIELDS,
        CREATED_AT,
        EXTRACT_DATE,
    ),
    key=("customer_id", "extract_date"),
)

EMPLOYEES = Table(
    "employees",
    (
        Field("employee_id", ID, required=True),
        *PERSON_NAME_FIELDS,
        text("title", 50),
        Field("hire_date", "date", required=True),
        Field("reports_to", ID, parent="employees"),
        CREATED_AT,
        EXTRACT_DATE,
    ),
    key=("employee_id", "extract_date"),
)

STORES = Table(
    "stores",
    (
        Field("store_id", ID, required=True),
        text("store_name", 100, required=True),
        Field("manager_id", ID, parent="employees"),
        text("address"),
        *LOCATION_FIELDS,
        CREATED_AT,
        EXTRACT_DATE,
    ),
    key=("store_id", "extract_date"),
)

STORE_ORDERS = Table(
    "store_orders",
    (
        Field("order_id", ID, required=True),
        Field("customer_id", ID, parent="customers"),
        Field("employee_id", ID, parent="employees"),
        Field("store_id", ID, parent="stores"),
        Field("order_date", TIME, required=True),
        Field("required_date", TIME),
        Field("shipped_date", TIME),
        text("status", 20, default="Pending"),
        CREATED_AT,
        EXTRACT_DATE,
    ),
    key=("order_id",),
)

ORDER_DETAILS = Table(
    "order_details",
    (
        Field("order_id", ID, required=True, parent="store_orders"),
        Field("product_id", ID, required=True, parent="products"),
        Field("unit_price", MONEY, required=True),
        Field("quantity", "int", required=True),
        Field("discount", "decimal(4,2)", default=0),
        EXTRACT_DATE,
    ),
    key=("order_id", "product_id"),
)

INVENTORY_TRANSACTIONS = Table(
    "inventory_transactions",
    (
        Field("transaction_id", ID, required=True),
        Field("store_id", ID, parent="stores"),
        Field("product_id", ID, parent="products"),
        text("transaction_type", 20, required=True),
        Field("quantity", "int", required=True),
        Field("transaction_date", TIME, default=ComputedDefault.RUN_CLOCK),
        Field("reference_id", ID),
        CREATED_AT,
        EXTRACT_DATE,
    ),
    key=("transaction_id",),
)

WEB_CUSTOMERS = Table(
    "web_customers",
    (
        Field("customer_id", ID, required=True),
        text("name", 100),
        text("email", 100),
        EXTRACT_DATE,
    ),
    key=("customer_id", "extract_date"),
)

WEB_ORDERS = Table(
    "web_orders",
    (
        Field("order_id", ID, required=True),
        Field("customer_id", ID, parent="web_customers"),
        Field("order_date", "date"),
        Field("total_amount", MONEY),
        EXTRACT_DATE,
    ),
    key=("order_id",),
)

WEB_ORDER_ITEMS = Table(
    "web_order_items",
    (
        Field("order_id", ID, parent="web_orders"),
        Field("product_id", ID, parent="products"),
        Field("quantity", "int"),
        Field("unit_price", MONEY),
        EXTRACT_DATE,
    ),
)

POS_SALES = Table(
    "till_sales",
    (
        text("transaction_id", 50, required=True),
        Field("transaction_time", TIME, required=True),
        Field("product_id", ID, parent="products"),
        Field("customer_id", ID, parent="customers"),
        Field("store_id", ID, parent="stores"),
        Field("quantity", "int", required=True),
        Field("unit_price", MONEY, required=True),
        Field("discount_amount", MONEY, required=True),
        Field("sales_amount", MONEY, required=True),
        Field("profit_amount", MONEY, required=True),
        EXTRACT_DATE,
    ),
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        CATEGORIES,
        PRODUCTS,
        CUSTOMERS,
        EMPLOYEES,
        STORES,
        STORE_ORDERS,
        ORDER_DETAILS,
        INVENTORY_TRANSACTIONS,
        WEB_CUSTOMERS,
        WEB_ORDERS,
        WEB_ORDER_ITEMS,
        POS_SALES,
    )
}
