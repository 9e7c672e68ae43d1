import shutil
from datetime import date

import pytest

from starloom.errors import ConstraintError, LoadOrderError
from starloom.maintenance.archive import archive_facts
from starloom.model.derived import LOAD_AUDIT, REJECTED_INVENTORY, REJECTED_SALES
from starloom.model.star import (
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
    PRODUCT,
    STAR_TABLES,
)
from starloom.plans.full_load import run_full_load, run_late_lines_load
from starloom.plans.integrity import verify_dimension_keys, verify_references
from starloom.plans.run import Audit
from starloom.queries import reports
from starloom.queries.recovery import InjectedFailure, fail_after
from starloom.reports import views
from starloom.reports.star import ExtractStarSchema, WarehouseStarSchema
from starloom.sources.warehouse import Warehouse
from tests.comparing import physical_plan
from tests.shop import (
    DAY_1,
    DAY_2,
    DAY_3,
    MASTER_DATA,
    collect_row_counts,
    get_final_plan,
    create_shop_extracts,
    values,
)

SOURCE_DATA = {
    "store_orders": [
        {"order_date": "2023-01-01 10:00"},
        {"order_id": 2, "customer_id": 2, "order_date": "2023-01-02 11:00"},
        {"order_id": 3, "employee_id": None, "order_date": "2026-01-01"},
    ],
    "order_details": [
        {"unit_price": "699.99"},
        {"unit_price": "699.99"},
        {"order_id": 2, "product_id": 2, "unit_price": "1299.99", "discount": "0.10"},
        {"order_id": 3, "discount": None},
        {"order_id": 4, "product_id": 9},
    ],
    "inventory_transactions": [
        {"transaction_id": 1, "quantity": 50},
        {"transaction_id": 2, "product_id": 2, "quantity": 25},
        {"transaction_id": 3, "transaction_type": "OUT"},
        {"transaction_id": 4, "product_id": 2, "transaction_type": "OUT"},
        {"transaction_id": 5, "store_id": 9},
    ],
}


@pytest.fixture(scope="module")
def extracts(spark):
    return create_shop_extracts(spark, **SOURCE_DATA)


@pytest.fixture(scope="module")
def unbroken(spark, extracts, tmp_path_factory):
    """Return a shared warehouse after one uninterrupted full load. Tests must not modify it."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("unbroken"))
    run_full_load(extracts, warehouse, DAY_2)
    return warehouse


@pytest.fixture
def loaded(unbroken, warehouse):
    shutil.copytree(unbroken.root, warehouse.root)
    return warehouse


def test_sales_facts(unbroken):
    amount_columns = ("discount_amount", "sales_amount", "cost_amount", "profit_amount")
    assert values(
        unbroken.read(FACT_SALES), "sales_key", "date_key", *amount_columns
    ) == [
        (1, 1097, "0.00", "699.99", "489.99", "210.00"),
        (2, 1098, "130.00", "1169.99", "909.99", "351.00"),
    ]


def test_inventory_facts(unbroken):
    quantity_columns = (
        "quantity_on_hand",
        "quantity_received",
        "quantity_sold",
        "quantity_on_order",
    )
    assert values(
        unbroken.read(FACT_INVENTORY), "product_id", *quantity_columns, "stock_value"
    ) == [
        (1, 49, 50, 1, 0, "34299.51"),
        (2, 24, 25, 1, 0, "31199.76"),
    ]


def test_rejected_rows_are_stored_with_their_reasons(unbroken):
    assert values(unbroken.read(REJECTED_SALES), "order_id", "reasons") == [
        (3, "date,employee,discount"),
        (4, "order,product"),
    ]
    assert values(unbroken.read(REJECTED_INVENTORY), "store_id", "reasons") == [
        (9, "store")
    ]


def test_star_schema_can_be_queried_with_sql(spark, unbroken):
    views.publish_star(unbroken)
    assert values(spark.table("vw_sales_analysis")) == [
        (
            2023,
            "January  ",
            "Notebook",
            "Gadgets",
            "Bo Reed",
            "Harbour",
            1,
            "1169.99",
            "351.00",
        ),
        (
            2023,
            "January  ",
            "Phone",
            "Gadgets",
            "Ada Moss",
            "Harbour",
            1,
            "699.99",
            "210.00",
        ),
    ]
    weekday_sales_sql = (
        "SELECT day_name, sales_amount FROM fact_sales JOIN dim_date USING (date_key)"
    )
    assert values(spark.sql(weekday_sales_sql)) == [
        ("Monday   ", "1169.99"),
        ("Sunday   ", "699.99"),
    ]
    assert values(spark.sql("SELECT DISTINCT category FROM dim_product")) == [
        ("Gadgets",)
    ]
    assert spark.table("fact_sales_rejected").count() == 2


@pytest.mark.parametrize(
    "report",
    [*views.VIEWS.values(), views.sales_by_category_month, views.customer_purchases],
)
def test_reports_from_warehouse_and_extracts_match(extracts, unbroken, report):
    warehouse_rows = collect_row_counts(report(WarehouseStarSchema(unbroken)))
    assert warehouse_rows and warehouse_rows == collect_row_counts(
        report(ExtractStarSchema(extracts))
    )


@pytest.mark.parametrize(
    ("view", "condition"),
    [
        ("vw_sales_analysis", "year = 2023"),
        ("vw_daily_sales", "full_date = '2023-01-02'"),
        ("vw_inventory_status", "full_date >= '2023-01-01'"),
    ],
)
def test_view_date_filter_uses_dynamic_partition_pruning(unbroken, view, condition):
    filtered_df = views.VIEWS[view](WarehouseStarSchema(unbroken)).filter(condition)
    assert "dynamicpruningexpression(year_month" in get_final_plan(filtered_df)


@pytest.mark.parametrize("name", ["sales_analysis", "daily_sales", "inventory_status"])
def test_view_prunes_unused_columns(spark, data_dir, name):
    plan = physical_plan(getattr(reports, name)(spark, str(data_dir / "sf0.001")))
    assert "product_name" in plan
    assert not any(
        column in plan for column in ("address", "supplier_id", "email", "hire_date")
    )


def test_full_load_is_idempotent(extracts, loaded):
    previous_commit = loaded.commit
    run_full_load(extracts, loaded, DAY_2)
    assert loaded.commit == previous_commit
    assert run_full_load(extracts, loaded, DAY_3).number == 2
    assert loaded.commit.tables == previous_commit.tables
    assert loaded.unused_folders() == []


def test_rejects_backdated_load(extracts, loaded):
    with pytest.raises(LoadOrderError):
        run_full_load(extracts, loaded, DAY_1)


@pytest.mark.parametrize(
    ("step", "facts_stored"), [("fact_sales before 2023-01-02", 1), ("dimensions", 0)]
)
def test_restarted_load_matches_uninterrupted_load(
    extracts, unbroken, warehouse, step, facts_stored
):
    with pytest.raises(InjectedFailure):
        run_full_load(
            extracts, warehouse, DAY_2, [date(2023, 1, 2)], on_step=fail_after(step)
        )
    assert warehouse.read(FACT_SALES).count() == facts_stored
    run_full_load(extracts, warehouse, DAY_2)
    for table in (*STAR_TABLES.values(), REJECTED_SALES, REJECTED_INVENTORY):
        assert collect_row_counts(warehouse.read(table)) == collect_row_counts(
            unbroken.read(table)
        ), table.name


def test_failed_single_transaction_load_rolls_back_but_keeps_audit(
    spark, extracts, warehouse
):
    with pytest.raises(InjectedFailure), Audit(
        warehouse
    ) as audit, warehouse.transaction() as transaction:
        run_full_load(extracts, transaction, DAY_2, on_step=audit.record)
        assert spark.table("vw_sales_analysis").isEmpty()
        raise InjectedFailure
    assert spark.table("vw_sales_analysis").isEmpty()
    assert not warehouse.has_rows(*STAR_TABLES.values())
    audit_df = warehouse.read(LOAD_AUDIT).filter("run_failed")
    steps = values(audit_df, "step", "rows_read", "rows_written")
    assert steps == [
        ("dimensions", 6, 6),
        ("fact_inventory", 5, 2),
        ("fact_sales", 5, 2),
    ]


def test_late_line_loads_only_on_backfill_and_existing_facts_keep_dimension_version(
    spark, loaded
):
    renamed_product = {"product_id": 2, "product_name": "Laptop", "extract_date": DAY_3}
    order_details = [
        *SOURCE_DATA["order_details"],
        {"product_id": 2, "extract_date": DAY_3},
    ]
    updated_extracts = create_shop_extracts(
        spark,
        **SOURCE_DATA | {"order_details": order_details},
        products=[*MASTER_DATA["products"], renamed_product]
    )
    run_full_load(updated_extracts, loaded, DAY_3)
    assert loaded.read(FACT_SALES).count() == 2
    for _ in range(2):
        run_late_lines_load(updated_extracts, loaded, DAY_3)
        sales = values(
            WarehouseStarSchema(loaded).sales(PRODUCT),
            "sales_key",
            "product.product_name",
        )
        assert sales == [(1, "Phone"), (2, "Notebook"), (3, "Laptop")]


def test_archived_facts_are_not_reloaded(extracts, loaded):
    for fact_table in (FACT_SALES, FACT_INVENTORY):
        assert archive_facts(loaded, fact_table, DAY_1) == 2
    run_full_load(extracts, loaded, DAY_3)
    assert not loaded.has_rows(FACT_SALES, FACT_INVENTORY)


def test_conflicting_order_lines_abort_load_before_writing_facts(spark, warehouse):
    conflicting_extracts = create_shop_extracts(
        spark, store_orders=[{}], order_details=[{}, {"quantity": 2}]
    )
    with pytest.raises(ConstraintError, match="order lines conflict"):
        run_full_load(conflicting_extracts, warehouse, DAY_1)
    assert not warehouse.has_rows(FACT_SALES, FACT_INVENTORY)


def test_detects_duplicate_and_missing_dimension_keys(loaded):
    with loaded.transaction() as transaction:
        first_product_df = transaction.read(DIM_PRODUCT).filter("product_id = 1")
        transaction.overwrite(DIM_PRODUCT, first_product_df.union(first_product_df))
    with pytest.raises(ConstraintError, match="not unique"):
        verify_dimension_keys(loaded, [PRODUCT])
    with pytest.raises(ConstraintError, match="in no dimension"):
        verify_references(loaded, FACT_SALES)
