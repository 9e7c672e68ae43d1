from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, input_file_name, trunc

from starloom.errors import LoadOrderError
from starloom.functions.dates import END_OF_TIME, Period
from starloom.model import star
from starloom.model.derived import get_quarantine_table
from starloom.model.source import WEB_CUSTOMERS
from starloom.model.star import CUSTOMER, EMPLOYEE, PRODUCT, STORE, WEB_CUSTOMER
from starloom.model.table import Dimension, text
from starloom.plans import dimensions
from starloom.quality.checks import scd2_history
from starloom.sources.warehouse import Warehouse
from tests.shop import DAY_1, DAY_2, DAY_3, create_df, create_shop_extracts, values


def load_price(spark, warehouse, price, load_date):
    extracts = create_shop_extracts(spark, products=[{"unit_price": price}])
    return dimensions.load_snapshots(warehouse, extracts, [PRODUCT], load_date)


def expected_scd2_history(emails: dict) -> list[tuple]:
    """Build SCD2 history row by row, using the first of each extract's month as its load date."""
    versions_by_customer = {}
    for (customer_id, extract_date), email in sorted(emails.items()):
        versions, load_date = versions_by_customer.setdefault(
            customer_id, []
        ), extract_date.replace(day=1)
        if versions and versions[-1]["email"] == email:
            continue
        if versions and versions[-1]["from"] == load_date:
            versions[-1] |= {
                "email": email,
                "overwrites": versions[-1]["overwrites"] + 1,
            }
            continue
        if versions:
            versions[-1]["to"] = load_date - timedelta(1)
        versions.append(
            {"email": email, "from": load_date, "to": END_OF_TIME, "overwrites": 0}
        )
    return [
        (
            customer_id,
            version,
            record["email"],
            str(record["from"]),
            str(record["to"]),
            record["overwrites"],
        )
        for customer_id, versions in versions_by_customer.items()
        for version, record in enumerate(versions, start=1)
    ]


DAYS = st.dates(date(2023, 1, 1), date(2023, 6, 30))


@given(
    st.dictionaries(
        st.tuples(st.integers(1, 3), DAYS),
        st.sampled_from(["a", "A", None]),
        min_size=25,
    ),
    DAYS,
)
def test_merge_in_two_batches_matches_row_by_row_load(spark, emails, cutoff_date):
    rows = [
        {"customer_id": customer_id, "extract_date": extract_date, "email": email}
        for (customer_id, extract_date), email in emails.items()
    ]
    extracts = create_shop_extracts(spark, customers=rows)
    warehouse = Warehouse.temporary(spark)
    for available_extracts in (extracts.up_to(cutoff_date), extracts):
        dimensions.load_extracts_incrementally(
            warehouse, available_extracts, [CUSTOMER], trunc("extract_date", "month")
        )
    customers_df = warehouse.read(CUSTOMER.table)
    columns = (
        "customer_id",
        "version",
        "email",
        "effective_date",
        "expiry_date",
        "overwrites",
    )
    expected = expected_scd2_history(emails)
    assert values(customers_df, *columns) == expected
    assert values(customers_df, "customer_key") == [
        (key + 1,) for key in range(len(expected))
    ]
    assert scd2_history(customers_df, "customer_id").findings.isEmpty()

    previous_commit = warehouse.commit
    dimensions.load_extracts_incrementally(
        warehouse, extracts, [CUSTOMER], trunc("extract_date", "month")
    )
    assert warehouse.commit == previous_commit


def test_change_expires_current_version_without_rewriting_history(spark, warehouse):
    load_price(spark, warehouse, "1.00", DAY_1)
    load_price(spark, warehouse, "2.00", DAY_2)
    expired_df = warehouse.read(PRODUCT.table).filter("NOT is_current")
    expired_files = {row[0] for row in expired_df.select(input_file_name()).collect()}
    assert load_price(spark, warehouse, "1.00", DAY_3) == 1
    products_df = warehouse.read(PRODUCT.table)
    assert values(
        products_df, "product_key", "version", "unit_price", "expiry_date", "is_current"
    ) == [
        (1, 1, "1.00", "2023-02-28", False),
        (2, 2, "2.00", "2023-03-31", False),
        (3, 3, "1.00", "9999-12-31", True),
    ]
    assert expired_files and expired_files < set(products_df.inputFiles())


def test_same_day_load_updates_in_place_and_backdated_load_is_rejected(
    spark, warehouse
):
    load_price(spark, warehouse, "1.00", DAY_2)
    load_price(spark, warehouse, "2.00", DAY_2)
    with pytest.raises(LoadOrderError):
        load_price(spark, warehouse, "3.00", DAY_1)
    columns = ("product_key", "version", "unit_price", "overwrites")
    assert values(warehouse.read(PRODUCT.table), *columns) == [(1, 1, "2.00", 1)]


def test_missing_rows_and_untracked_changes_do_not_expire_versions(spark, warehouse):
    dimensions.load_snapshots(warehouse, create_shop_extracts(spark), [PRODUCT], DAY_1)
    previous_commit = warehouse.commit
    partial_extracts = create_shop_extracts(
        spark, products=[{"unit_price": "699.99", "discontinued": True}]
    )
    assert dimensions.load_snapshots(warehouse, partial_extracts, [PRODUCT], DAY_2) == 0
    assert warehouse.commit == previous_commit


def test_loads_snapshot_without_extract_dates(spark, warehouse):
    snapshot_df = create_df(spark, "store_name string, store_id int", [("Quay", 7)])
    extracts = create_shop_extracts(spark).with_snapshots(DAY_2, stores=snapshot_df)
    dimensions.load_extracts(warehouse, extracts, [STORE])
    assert values(warehouse.read(STORE.table), "store_id", "effective_date") == [
        (7, str(DAY_2))
    ]


def test_web_and_retail_customers_with_same_id_are_not_merged(spark, warehouse):
    extracts = create_shop_extracts(
        spark, customers=[{}], web_customers=[{}, {}, {"customer_id": 2, "name": None}]
    )
    for dimension in (CUSTOMER, WEB_CUSTOMER, WEB_CUSTOMER):
        dimensions.load_snapshots(warehouse, extracts, [dimension], DAY_1)
    customers = values(
        warehouse.read(star.DIM_CUSTOMER), "customer_key", "origin", "last_name"
    )
    assert customers == [(1, "retail", "Moss"), (2, "web", "Webb")]
    rejected_df = warehouse.read(get_quarantine_table(WEB_CUSTOMERS))
    assert values(rejected_df, "customer_id", "reasons") == [(2, "name")]
    with pytest.raises(ValueError, match="share a table"):
        dimensions.load_snapshots(warehouse, extracts, [CUSTOMER, WEB_CUSTOMER], DAY_1)


def test_dimension_references_are_resolved_once_as_of_effective_date(spark, warehouse):
    extracts = create_shop_extracts(
        spark,
        employees=[
            {"employee_id": 1, "reports_to": 1, "extract_date": DAY_2},
            {"employee_id": 1, "reports_to": 1, "title": "Head", "extract_date": DAY_3},
            {"employee_id": 2, "reports_to": 1, "extract_date": DAY_1},
            {"employee_id": 3, "reports_to": 1, "extract_date": DAY_2},
        ],
        stores=[
            {"manager_id": 1, "extract_date": DAY_2},
            {"manager_id": 1, "city": "Quay", "extract_date": DAY_3},
        ],
    )
    for available_extracts in (extracts.up_to(DAY_2), extracts):
        dimensions.load_extracts_incrementally(
            warehouse, available_extracts, [STORE, EMPLOYEE]
        )
    supervisors = values(
        warehouse.read(EMPLOYEE.table), "employee_id", "supervisor_version"
    )
    assert supervisors == [(1, 1), (1, 2), (2, None), (3, 1)]
    assert values(warehouse.read(STORE.table), "version", "manager_key") == [
        (1, 1),
        (2, 4),
    ]


def test_custom_dimension_supports_string_ids(spark, warehouse):
    table = star.build_scd2_table("brand", text("owner"), id_type="string")
    brand = Dimension("brand", table, "brands", tracked=("owner",))
    rows = [("B2", "x", DAY_1), ("B1", "x", DAY_1), ("B1", "y", DAY_2)]
    source_df = create_df(
        spark, "brand_id string, owner string, extract_date date", rows
    )
    dimensions.merge_dimensions(warehouse, {brand: source_df}, col("extract_date"))
    actual = values(warehouse.read(table), "brand_key", "brand_id", "is_current")
    assert actual == [(1, "B1", False), (2, "B1", True), (3, "B2", True)]


@pytest.mark.parametrize("day", [DAY_1, DAY_2], ids=["correction", "new version"])
def test_change_rewrites_only_affected_key_range_partition(spark, warehouse, day):
    table = star.build_scd2_table("brand", text("owner"), keys_per_range=2)
    brand = Dimension("brand", table, "brands", tracked=("owner",))

    def merge_and_list_files(*rows):
        source_df = create_df(
            spark, "brand_id long, owner string, extract_date date", rows
        )
        dimensions.merge_dimensions(warehouse, {brand: source_df}, col("extract_date"))
        return set(warehouse.read(table, [0, 2]).inputFiles())

    assert merge_and_list_files(
        *((n, "x", DAY_1) for n in range(1, 6))
    ) == merge_and_list_files((3, "y", day))
    current_rows = values(
        warehouse.read(table, star.CURRENT_PARTITIONS), "brand_id", "owner"
    )
    assert current_rows == [(1, "x"), (2, "x"), (3, "y"), (4, "x"), (5, "x")]


def test_overlapping_calendar_loads_skip_duplicates_and_preserve_holidays(
    spark, warehouse
):
    assert dimensions.load_calendar(warehouse, Period.years(2023, 2023)) == 365
    dimensions.load_holidays(warehouse, create_df(spark, "full_date date", [(DAY_1,)]))
    assert dimensions.load_calendar(warehouse, Period.years(2023, 2024)) == 366
    calendar_df = warehouse.read(star.DIM_DATE)
    assert calendar_df.count() == 731
    assert values(calendar_df.filter("is_holiday"), "full_date") == [(str(DAY_1),)]
