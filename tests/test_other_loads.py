"""Tests for staged and direct loads, order entry, the inventory upsert and the yearly summary."""

from datetime import date
from decimal import Decimal

import pytest

from starloom.functions.dates import INITIAL_WATERMARK
from starloom.maintenance.archive import archive_facts, read_with_archive
from starloom.model import derived
from starloom.model.star import (
    FACT_INVENTORY,
    FACT_SALES,
    PRODUCT,
    STAR_TABLES,
    STOCK_QUANTITIES,
    STORE,
)
from starloom.operators.stock import aggregate_daily_movements, running_balance
from starloom.plans import order_entry
from starloom.plans.dimensions import load_dimensions
from starloom.plans.direct_load import run_direct_load
from starloom.plans.inventory import load_inventory
from starloom.plans.marts import refresh_yearly_sales
from starloom.plans.ready_made_load import run_prebuilt_load
from starloom.plans.run import LoadRun
from starloom.plans.staged_load import (
    run_staged_load,
    stage_orders,
    get_web_sales_watermark,
)
from starloom.queries.recovery import InjectedFailure, fail_after
from starloom.reports.star import WarehouseStarSchema
from starloom.reports.views import customer_purchases, daily_sales
from tests.shop import (
    DAY_1,
    DAY_2,
    create_df,
    create_shop_extracts,
    create_source_df,
    values,
)


def create_web_extracts(spark, **order_dates):
    orders = [
        {"order_id": int(name[1:]), "order_date": day}
        for name, day in order_dates.items()
    ]
    items = [{"order_id": order["order_id"]} for order in orders]
    return create_shop_extracts(
        spark, web_orders=orders, web_order_items=[*items, {"quantity": None}]
    )


def test_staged_load_ingests_only_new_orders_on_or_after_watermark(spark, warehouse):
    assert get_web_sales_watermark(warehouse) == INITIAL_WATERMARK
    run_staged_load(create_web_extracts(spark, o1="2023-01-10"), warehouse, DAY_1)
    assert get_web_sales_watermark(warehouse) == date(2023, 1, 10)

    next_extracts = create_web_extracts(
        spark, o1="2023-01-10", o2="2023-01-10", o3="2023-01-09"
    )
    with pytest.raises(InjectedFailure):
        run_staged_load(
            next_extracts, warehouse, DAY_2, on_step=fail_after("fact_sales")
        )
    for _ in range(2):
        run_staged_load(next_extracts, warehouse, DAY_2)
    facts = values(
        warehouse.read(FACT_SALES), "order_id", "load_run", "store_key", "employee_key"
    )
    assert facts == [(1, 1, None, None), (2, 2, None, None)]
    assert values(warehouse.read(derived.REJECTED_SALES), "reasons") == [("amount",)]
    assert not warehouse.has_rows(derived.STG_ORDERS, derived.STG_ORDER_ITEMS)
    assert warehouse.unused_folders() == []


def test_staging_overwrites_previous_run(spark, warehouse):
    extracts = create_web_extracts(spark, o1="2023-01-09", o2="2023-01-10", o3=None)
    run = LoadRun(1, DAY_1)
    stage_orders(warehouse, extracts, INITIAL_WATERMARK, run)
    stage_orders(warehouse, extracts, date(2023, 1, 10), run)
    for table in (derived.STG_ORDERS, derived.STG_ORDER_ITEMS):
        assert values(warehouse.read(table), "order_id") == [(2,)]


def test_direct_and_staged_loads_share_star_schema(spark, warehouse):
    sale = {"quantity": 2, "sales_amount": "1999.98", "profit_amount": "400.00"}
    till_extracts = create_shop_extracts(
        spark, till_sales=[sale | {"transaction_time": DAY_1}, {"store_id": 9}]
    )
    stock_levels_df = create_df(
        spark,
        "full_date date, product_id bigint, store_id bigint, quantity_on_hand bigint,"
        " quantity_received bigint, quantity_sold bigint, stock_value decimal(10,2)",
        [(DAY_1, 1, 1, 100, 50, 2, Decimal("99999.00"))],
    )
    for _ in range(2):
        run_direct_load(till_extracts, warehouse, DAY_1, stock_levels=stock_levels_df)
    expected_sale = (
        "2023-02-01",
        "Phone",
        "Ada Moss",
        "Harbour",
        2,
        "1999.98",
        "400.00",
    )
    assert set(STAR_TABLES) <= set(warehouse.commit.tables)
    assert values(spark.table("vw_daily_sales")) == [expected_sale]
    assert values(spark.table("vw_inventory_status")) == [
        ("2023-02-01", "Phone", "Harbour", 100, "99999.00")
    ]
    assert values(warehouse.read(derived.REJECTED_SALES), "reasons") == [("store",)]

    run_staged_load(create_web_extracts(spark, o1="2023-01-10"), warehouse, DAY_2)
    assert values(daily_sales(WarehouseStarSchema(warehouse))) == [expected_sale]
    assert values(customer_purchases(WarehouseStarSchema(warehouse))) == [
        ("retail", 1, 1, "1999.98"),
        ("web", 1, 1, "10.00"),
    ]


def test_order_entry_assigns_ids_after_max_existing_id(spark, warehouse):
    headers_df = create_source_df(
        spark,
        "web_orders",
        [{"order_id": 8}, {"order_id": 7}, {"order_id": 9, "order_date": None}],
    )
    items_df = create_source_df(
        spark,
        "web_order_items",
        [
            {"order_id": 7, "quantity": None},
            *({"order_id": ref} for ref in (7, 8, 8, 9)),
        ],
    )
    batch = [
        df.withColumnRenamed("order_id", "batch_ref") for df in (headers_df, items_df)
    ]
    order_entry.enter_orders(
        warehouse, *batch, existing=[spark.range(41).toDF("order_id")]
    )
    assert values(warehouse.read(order_entry.REJECTED_HEADERS), "batch_ref") == [(9,)]
    assert values(
        warehouse.read(order_entry.REJECTED_ITEMS), "batch_ref", "reasons"
    ) == [
        (7, "quantity"),
        (8, "repeated_product"),
        (8, "repeated_product"),
        (9, "order"),
    ]
    order_entry.enter_orders(warehouse, *batch)
    orders = values(warehouse.read(derived.ENTERED_ORDERS), "order_id", "batch_ref")
    assert orders == [(41, 7), (42, 8), (43, 7), (44, 8)]
    assert values(warehouse.read(derived.ENTERED_LINES), "order_id") == [(41,), (43,)]


def test_quantity_on_hand_is_daily_net_and_subtracts_other_movement_types(spark):
    movements_df = create_source_df(
        spark,
        "inventory_transactions",
        [
            {"quantity": 10, "transaction_date": DAY_1},
            {"quantity": 3, "transaction_type": "OUT", "transaction_date": DAY_2},
            {"quantity": 4, "transaction_type": "ADJ", "transaction_date": DAY_2},
        ],
    )
    totals = values(
        aggregate_daily_movements(movements_df).drop(
            "full_date", "product_id", "store_id"
        )
    )
    assert totals == [(-7, 0, 3), (10, 10, 0)]
    balances = values(
        running_balance(movements_df), "opening_balance", "closing_balance"
    )
    assert balances == [(0, 10), (10, 3)]


def test_late_movement_updates_daily_fact_without_rewriting_other_partitions(
    spark, warehouse
):
    def run_load(run_date, price, movements):
        extracts = create_shop_extracts(
            spark, products=[{"unit_price": price}], inventory_transactions=movements
        )
        run = LoadRun.start(warehouse, run_date)
        load_dimensions(warehouse, extracts, [PRODUCT, STORE], run)
        load_inventory(
            warehouse,
            aggregate_daily_movements(extracts["inventory_transactions"]),
            run,
        )

    january = {"transaction_date": "2023-01-05"}
    february = {"transaction_date": "2023-02-05"}
    run_load(DAY_1, "10.00", [january, february])
    january_files = warehouse.read(FACT_INVENTORY, [202301]).inputFiles()
    run_load(DAY_2, "20.00", [january, february, february])
    facts = values(
        warehouse.read(FACT_INVENTORY), "inventory_key", "product_key", "stock_value"
    )
    assert facts == [(1, 1, "10.00"), (2, 2, "40.00")]
    assert warehouse.read(FACT_INVENTORY, [202301]).inputFiles() == january_files

    archive_facts(warehouse, FACT_INVENTORY, DAY_1)
    run_load(DAY_2, "20.00", [january, january, february, february])
    tiers = values(
        read_with_archive(warehouse, FACT_INVENTORY),
        "inventory_key",
        "tier",
        "stock_value",
    )
    assert tiers == [(1, "archive", "40.00"), (2, "live", "40.00")]


def test_summary_refresh_is_incremental_and_does_not_double_count(spark, warehouse):
    initial_rows = [{"customer_id": None}, {"transaction_time": "2022-05-05"}]
    new_rows = [{"customer_id": None, "extract_date": DAY_2}]
    refresh_yearly_sales(warehouse, create_source_df(spark, "till_sales", initial_rows))
    prior_year_files = warehouse.read(derived.YEARLY_SALES, [2022]).inputFiles()
    for batch in (new_rows, initial_rows + new_rows):
        refresh_yearly_sales(warehouse, create_source_df(spark, "till_sales", batch))
    summary = values(
        warehouse.read(derived.YEARLY_SALES), "year", "customer_id", "total_sales"
    )
    assert summary == [(2022, 1, "10.00"), (2023, None, "20.00")]
    assert warehouse.read(derived.YEARLY_SALES, [2022]).inputFiles() == prior_year_files


def test_summary_refresh_includes_new_rows_on_latest_extract_date(spark, warehouse):
    for line_count in (1, 2, 2):
        refresh_yearly_sales(
            warehouse, create_source_df(spark, "till_sales", [{}] * line_count)
        )
        assert values(warehouse.read(derived.YEARLY_SALES), "line_count") == [
            (line_count,)
        ]


def test_prebuilt_load_preserves_version_attributes_and_keys(spark, warehouse):
    def load_versions(*versions):
        products_df = create_df(
            spark,
            "product_id bigint, brand string, effective_date date, expiry_date date",
            versions,
        ).selectExpr(
            "*", "'Phone' AS product_name", "'Tech' AS category_name", "5 AS unit_price"
        )
        stores_df = spark.sql(
            "SELECT 1 AS store_id, 'Quay' AS store_name, 'Bo' AS manager"
        )
        run_prebuilt_load(
            warehouse, DAY_2, {PRODUCT: products_df, STORE: stores_df}, stock_levels_df
        )

    stock_levels_df = create_df(
        spark, "full_date date", [(date(2023, 1, 1),), (DAY_1,), (DAY_2,)]
    )
    for column in ("product_id", "store_id", *STOCK_QUANTITIES, "stock_value"):
        stock_levels_df = stock_levels_df.selectExpr("*", f"1L AS {column}")
    load_versions((1, "Old", DAY_1, DAY_1), (None, "Nameless", None, None))
    assert (
        values(warehouse.read(derived.REJECTED_INVENTORY), "reasons")
        == [("product",)] * 2
    )
    load_versions((1, "Old", DAY_1, DAY_1), (1, "New", DAY_2, None))
    stock_df = WarehouseStarSchema(warehouse).stock(PRODUCT, STORE)
    assert values(
        stock_df, "inventory_key", "product_key", "product.brand", "store.manager"
    ) == [
        (1, 1, "Old", "Bo"),
        (2, 2, "New", "Bo"),
    ]
    assert values(
        warehouse.read(derived.get_quarantine_table(PRODUCT.table)), "brand"
    ) == [("Nameless",)]
