"""A small synthetic retail dataset, and helpers to create and inspect DataFrames in tests."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.model.source import SOURCE_TABLES
from starloom.sources.extracts import Extracts

DAY_1 = date(2023, 2, 1)
DAY_2 = date(2023, 3, 1)
DAY_3 = date(2023, 4, 1)

# Defaults for columns that a test does not set.
DEFAULT_VALUES = {
    **dict.fromkeys(
        ("category_id", "product_id", "customer_id", "employee_id", "store_id"), 1
    ),
    **dict.fromkeys(("order_id", "transaction_id", "quantity", "units_in_stock"), 1),
    **dict.fromkeys(
        ("order_date", "transaction_date", "transaction_time"), "2023-01-02"
    ),
    **dict.fromkeys(("hire_date", "extract_date"), "2023-01-03"),
    **dict.fromkeys(("discount", "discount_amount"), "0.00"),
    **dict.fromkeys(("unit_price", "sales_amount"), "10.00"),
    "profit_amount": "3.00",
    "category_name": "Gadgets",
    "product_name": "Phone",
    "first_name": "Ada",
    "last_name": "Moss",
    "name": "Cy Webb",
    "store_name": "Harbour",
    "transaction_type": "IN",
}

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(10,2)": Decimal,
    "decimal(4,2)": Decimal,
    "string": str,
}

MASTER_DATA = {
    "categories": [{}],
    "products": [
        {"unit_price": "699.99"},
        {"product_id": 2, "product_name": "Notebook", "unit_price": "1299.99"},
    ],
    "customers": [{}, {"customer_id": 2, "first_name": "Bo", "last_name": "Reed"}],
    "web_customers": [{}],
    "employees": [{}],
    "stores": [{"manager_id": 1}],
}


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a source table from `DEFAULT_VALUES` overrides; dates and decimals may be strings."""
    table = SOURCE_TABLES[table_name]

    def get_field_value(row: dict, field) -> object:
        raw_value = (DEFAULT_VALUES | row).get(field.name)
        parse = _PARSERS.get(field.type)
        return parse(str(raw_value)) if parse and raw_value is not None else raw_value

    return create_df(
        spark,
        table.schema,
        [[get_field_value(row, f) for f in table.fields] for row in rows],
    )


def create_shop_extracts(spark: SparkSession, **tables: list[dict]) -> Extracts:
    """Create extracts from the master data, with the given tables added or replaced."""
    frames = {
        name: create_source_df(spark, name, rows)
        for name, rows in (MASTER_DATA | tables).items()
    }
    return Extracts(spark, frames=frames)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates, timestamps and decimals to strings."""
    normalized_rows = [
        tuple(
            str(value) if isinstance(value, (date, Decimal)) else value for value in row
        )
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
