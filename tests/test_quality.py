import json
from datetime import date

import pytest

from starloom.errors import ConstraintError
from starloom.functions.dates import END_OF_TIME
from starloom.model.derived import CLEAN_MOVEMENTS
from starloom.model.source import SOURCE_TABLES
from starloom.operators.members import members_from_extracts
from starloom.quality import checks, cleaning
from tests.shop import DAY_1, create_df, create_shop_extracts, values

VALID_DATA = {
    "store_orders": [{}],
    "order_details": [{}],
    "web_orders": [{}],
    "web_order_items": [{}],
}

# Synthetic email addresses for testing.
EMAILS = [None, None, "a@example.test", "a@example.test", "A@example.test"]

VIOLATION_CASES = {
    "not_null": (
        "web_order_items",
        [{"quantity": None, "unit_price": None}],
        ["quantity,unit_price"],
    ),
    "primary_key": (
        "web_order_items",
        [{}, {"quantity": 2}, {"product_id": None}],
        ["conflict", "conflict", "null_key"],
    ),
    "unique": (
        "customers",
        [{"customer_id": n, "email": email} for n, email in enumerate(EMAILS)],
        ["email", "email"],
    ),
    "foreign_keys": (
        "store_orders",
        [{"store_id": 9, "customer_id": None}],
        ["store_id"],
    ),
    "supervisors": (
        "employees",
        [{"reports_to": 2}, {"employee_id": 2, "reports_to": 9, "extract_date": DAY_1}],
        ["late", "missing"],
    ),
    "type_bounds": (
        "stores",
        [{"address": "é" * 200 + " "}, {"store_id": 2, "address": "x" * 201}],
        ["address"],
    ),
}


@pytest.mark.parametrize("name", checks.SOURCE_CHECKS)
def test_check_stores_violations_until_resolved(spark, warehouse, name):
    table, rows, expected_rules = VIOLATION_CASES[name]
    check = checks.SOURCE_CHECKS[name](
        create_shop_extracts(spark, **VALID_DATA | {table: rows})
    )
    with pytest.raises(ConstraintError, match=f"{len(expected_rules)} violations"):
        checks.run_check(warehouse, check).enforce()
    violations = values(warehouse.read(check.violations_table))
    assert [row[:2] for row in violations] == [(table, rule) for rule in expected_rules]
    assert all(
        set(SOURCE_TABLES[table].required) <= set(json.loads(row[2]))
        for row in violations
    )

    checks.run_check(
        warehouse, checks.SOURCE_CHECKS[name](create_shop_extracts(spark, **VALID_DATA))
    ).enforce()
    assert not warehouse.has_rows(check.violations_table)


def test_scd2_history_check_reports_violations(spark, warehouse):
    def january(day):
        return date(2023, 1, day)

    versions_df = create_df(
        spark,
        "id int, version int, effective_date date, expiry_date date, is_current boolean",
        [
            (1, 1, january(1), january(4), False),
            (1, 2, january(5), END_OF_TIME, True),
            (2, 1, january(3), january(2), False),
            (2, 2, january(5), january(9), False),
            (3, 1, january(1), END_OF_TIME, True),
            (3, 2, january(5), END_OF_TIME, True),
        ],
    )
    result = checks.run_check(warehouse, checks.scd2_history(versions_df, "id"))
    assert not result.passed
    assert values(result.findings) == [
        (2, None, "no_current"),
        (2, 1, "gap"),
        (2, 1, "inverted"),
        (3, None, "many_current"),
        (3, 1, "overlap"),
    ]


def test_valid_movements_are_normalized_and_rejects_keep_raw_values(spark, warehouse):
    invalid_fields = {
        "quantity": 0,
        "transaction_date": None,
        "product_id": 9,
        "store_id": None,
    }
    extracts = create_shop_extracts(
        spark,
        inventory_transactions=[
            {"transaction_type": " out "},
            {"transaction_id": 2, "transaction_type": "adj ", **invalid_fields},
        ],
    )
    movements_df = extracts["inventory_transactions"]
    validated = cleaning.validate_movements(
        movements_df, members_from_extracts(extracts)
    )
    cleaning.write_movements(warehouse, validated)
    assert values(warehouse.read(CLEAN_MOVEMENTS), "transaction_type") == [("OUT",)]
    rejected = values(
        warehouse.read(cleaning.REJECTED_MOVEMENTS), "transaction_type", "reasons"
    )
    assert rejected == [("adj ", "type,quantity,date,product,store")]
