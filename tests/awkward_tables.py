"""Small source tables full of edge-case values. All names, emails and numbers are synthetic.

They satisfy the source constraints (required columns, unique order IDs, one row per entity and day)
and are otherwise as adversarial as possible.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.model.source import SOURCE_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}

IDS = [-(2**40), -1, 0, 1, 2, 3, 4, 5, 2**31, 2**53 + 1, 2**53 + 2, 2**62]
UNKNOWN_ID = 404
TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a",
    "a ",
    "a b",
    "a  b",
    "a\tb c",
    "NULL",
    "\\N",
    "007",
    "é",
    "é",
    "ın",
    "K",
    "k",
    "\U0001f600 ￿",
    'a,"b"\\',
    "a\r\nb\rc\n",
    "x" * 50 + " " + "y" * 51,
    "\U0001f600" * 200 + "  ",
    "z" * 201,
]
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2019-11-30",
        "2019-12-31",
        "2020-01-01",
        "2020-02-29",
        "2021-01-03",
        "2021-12-31",
        "2022-01-01",
        "2023-01-01",
        "2023-07-01",
        "2023-07-02",
        "2023-10-02",
        "2023-10-03",
        "2023-12-31",
        "2024-01-01",
        "2024-01-02",
        "2024-01-14",
        "2024-01-15",
        "2024-12-30",
        "2024-12-31",
        "2025-01-01",
        "2025-12-31",
        "2026-01-01",
        "2026-05-01",
    )
]
# A date in the distant past, and local times in DST gaps or overlaps in New York and Berlin.
RARE_TIMES = [
    "1899-12-30 00:00",
    "2023-03-12 02:30",
    "2023-03-26 02:30",
    "2023-11-05 01:30",
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=12, microseconds=120),
    timedelta(1, microseconds=-1),
]
PRICES = ["0.00", "0.01", "0.05", "0.09", "-0.15", "19.99", "1299.99", "99999999.99"]
DISCOUNTS = ["0.00", "0.00", "0.10", "0.50", "-0.05", "1.00", "1.50", "99.99"]
QUANTITIES = [1, 1, 1, 2, 3, 7, 0, -1, -2, 2**31 - 1, -(2**31)]
MOVEMENT_TYPES = [
    "IN",
    "IN",
    "IN",
    "OUT",
    "OUT",
    "OUT",
    "ADJ",
    "in",
    " Out ",
    "ın",
    "\tIN",
    "",
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all source tables as Parquet. Any missing from `tables` are written empty."""
    for name, table in SOURCE_TABLES.items():
        schema = pa.schema(
            [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return folder


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    order_ids = [*IDS, *range(10, 200)]

    def generate_timestamp() -> datetime:
        if rng.random() < 0.15:
            return datetime.fromisoformat(rng.choice(RARE_TIMES))
        return datetime.fromisoformat(str(rng.choice(DAYS))) + rng.choice(TIMES_OF_DAY)

    generators_by_column = {
        "order_id": lambda: rng.choice([*order_ids, UNKNOWN_ID]),
        "reference_id": lambda: rng.choice(order_ids),
        "transaction_id": lambda: rng.choice("Rr") + str(rng.randrange(150)),
        "transaction_type": lambda: rng.choice(MOVEMENT_TYPES),
        "email": lambda: rng.choice(["a", "A", " a", "k", "K"])
        + str(rng.randrange(60)),
        "phone": lambda: rng.choice(["", " ", *map(str, range(150))]),
        "extract_date": lambda: rng.choice(DAYS),
    }
    generators_by_type = {
        "bigint": lambda: rng.choice([*IDS, UNKNOWN_ID]),
        "int": lambda: rng.choice(QUANTITIES),
        "string": lambda: rng.choice(TEXTS),
        "boolean": lambda: rng.random() < 0.2,
        "date": lambda: generate_timestamp().date(),
        "timestamp_ntz": generate_timestamp,
        "decimal(10,2)": lambda: Decimal(rng.choice(PRICES)),
        "decimal(4,2)": lambda: Decimal(rng.choice(DISCOUNTS)),
    }

    def generate_row(table_name: str, **overrides) -> dict:
        return {
            field.name: generators_by_column.get(
                field.name, generators_by_type[field.type]
            )()
            for field in SOURCE_TABLES[table_name].fields
            if field.required or rng.random() > 0.08
        } | overrides

    def generate_master_data(table_name: str) -> list[dict]:
        """Generate entity histories in which consecutive extracts change at most two attributes."""
        key_column, *attributes, _ = SOURCE_TABLES[table_name].columns
        rows = []
        for entity_id in IDS:
            current_row = generate_row(table_name, **{key_column: entity_id})
            for day in sorted(rng.sample(DAYS, rng.randint(1, 10))):
                random_row = generate_row(table_name)
                changes = {
                    column: random_row.get(column)
                    for column in rng.sample(attributes, 2)
                }
                current_row = current_row | changes | {"extract_date": day}
                rows.append(current_row)
        return rows

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    order_lines = (generate_row("order_details") for _ in range(900))
    return {
        "categories": [
            generate_row("categories", category_id=category_id) for category_id in IDS
        ],
        **{
            name: generate_master_data(name)
            for name in ("products", "customers", "employees", "stores")
        },
        "web_customers": add_duplicates(generate_master_data("web_customers")),
        "store_orders": [
            generate_row("store_orders", order_id=order_id) for order_id in order_ids
        ],
        "web_orders": [
            generate_row("web_orders", order_id=order_id) for order_id in order_ids
        ],
        "order_details": add_duplicates(
            list(
                {
                    (line["order_id"], line["product_id"]): line for line in order_lines
                }.values()
            )
        ),
        "web_order_items": add_duplicates(
            [generate_row("web_order_items") for _ in range(500)]
        ),
        "till_sales": add_duplicates([generate_row("till_sales") for _ in range(500)]),
        "inventory_transactions": [
            generate_row("inventory_transactions", transaction_id=i)
            for i in range(2000)
        ],
    }
