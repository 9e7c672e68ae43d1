"""Test that incremental loads skip old data, retry rejected rows and refresh published views."""

from pathlib import Path

import pytest

from starloom.maintenance.archive import archive_facts
from starloom.model.derived import (
    REJECTED_INVENTORY,
    REJECTED_SALES,
    RESOLVED_INVENTORY,
)
from starloom.model.star import FACT_INVENTORY, FACT_SALES, PRODUCT, STORE
from starloom.plans import sales
from starloom.plans.dimensions import load_dimensions, load_snapshots
from starloom.plans.full_load import run_full_load, run_late_lines_load, run_order_load
from starloom.plans.inventory import add_movements, load_new_movements
from starloom.plans.nightly_load import run_nightly_load
from starloom.plans.run import LoadRun
from starloom.plans.staged_load import run_staged_load
from starloom.reports.views import publish_star
from starloom.streaming.runner import Feed
from starloom.streaming.star import stream_order_sales
from tests.shop import (
    DAY_1,
    DAY_2,
    DAY_3,
    MASTER_DATA,
    create_shop_extracts,
    create_source_df,
    values,
)


def make_daily_batch(record_id: int, day: str) -> dict[str, list[dict]]:
    """Build an order, an order line and an inventory movement, all dated and extracted on `day`."""
    row = dict.fromkeys(("order_date", "transaction_date", "extract_date"), day)
    row |= {"order_id": record_id, "transaction_id": record_id}
    return {
        name: [row]
        for name in ("store_orders", "order_details", "inventory_transactions")
    }


def merge_batches(*batches: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        name: [row for batch in batches for row in batch.get(name, ())]
        for name in batches[0]
    }


def test_incremental_load_skips_old_lines_and_unchanged_partitions(
    spark, warehouse, monkeypatch
):
    orphan_row = {
        "product_id": 9,
        "transaction_date": "2022-06-01",
        "extract_date": "2022-06-01",
    }
    rejected_batch = dict.fromkeys(
        ("order_details", "inventory_transactions"), [orphan_row]
    )
    initial_batch = merge_batches(
        make_daily_batch(1, "2022-06-01"),
        rejected_batch,
        make_daily_batch(2, "2023-01-31"),
    )
    run_full_load(create_shop_extracts(spark, **initial_batch), warehouse, DAY_1)
    for fact in (FACT_SALES, FACT_INVENTORY):
        [file] = warehouse.read(fact, [202206]).inputFiles()
        # Corrupt the file so that the load fails if it reads this partition.
        Path(file.removeprefix("file://")).write_bytes(b"not Parquet at all")

    processed_lines = []
    original_resolve = sales.resolve_orders

    def spy(orders, lines, *args):
        processed_lines.extend(values(lines, "order_id", "product_id"))
        return original_resolve(orders, lines, *args)

    monkeypatch.setattr(sales, "resolve_orders", spy)
    run_full_load(
        create_shop_extracts(
            spark, **merge_batches(initial_batch, make_daily_batch(3, "2023-02-01"))
        ),
        warehouse,
        DAY_2,
    )
    assert processed_lines == [(1, 9), (2, 1), (3, 1)]
    for fact in (FACT_SALES, FACT_INVENTORY):
        assert values(warehouse.read(fact, [202301, 202302]), "load_run") == [
            (1,),
            (2,),
        ]


def test_nightly_incremental_extracts_resolve_previously_rejected_rows(
    spark, warehouse
):
    def load_nightly_batch(day, **new_rows):
        dated_rows = {
            name: [row | {"extract_date": day} for row in rows]
            for name, rows in new_rows.items()
        }
        empty_tables = {name: [] for name in MASTER_DATA if name != "categories"}
        run_nightly_load(
            create_shop_extracts(spark, **empty_tables | dated_rows), warehouse, day
        )

    fact_rows = [{}, {"product_id": 9, "transaction_id": 2}]
    first_batch = dict.fromkeys(("order_details", "inventory_transactions"), fact_rows)
    load_nightly_batch(DAY_1, **MASTER_DATA, **first_batch, store_orders=[{}])
    second_batch = {
        "products": [{"product_id": 9}],
        "order_details": [{"product_id": 2}],
        "inventory_transactions": [{"transaction_id": 3, "quantity": 4}],
    }
    load_nightly_batch(DAY_2, **second_batch)
    commit_after_load = warehouse.commit
    load_nightly_batch(DAY_2, **second_batch)
    assert warehouse.commit == commit_after_load

    assert values(warehouse.read(FACT_SALES), "product_id", "load_run") == [
        (1, 1),
        (2, 2),
        (9, 2),
    ]
    stock = values(warehouse.read(FACT_INVENTORY), "product_id", "quantity_on_hand")
    assert stock == [(1, 5), (9, 1)]
    for table in (REJECTED_SALES, RESOLVED_INVENTORY):
        assert values(warehouse.read(table), "product_id", "resolved_run") == [(9, 2)]
    assert not warehouse.has_rows(REJECTED_INVENTORY)


@pytest.mark.parametrize("offered_again", [True, False])
def test_product_is_retried_when_its_category_arrives(spark, warehouse, offered_again):
    products = [{"category_id": 2}, {"product_id": 2, "extract_date": DAY_1}]
    assert (
        load_snapshots(
            warehouse, create_shop_extracts(spark, products=products), [PRODUCT], DAY_1
        )
        == 1
    )
    later_extracts = create_shop_extracts(
        spark, products=products * offered_again, categories=[{}, {"category_id": 2}]
    )
    assert load_snapshots(warehouse, later_extracts, [PRODUCT], DAY_2) == 1


def test_rejected_inventory_day_is_not_double_counted(spark, warehouse):
    def create_movements(*rows):
        return create_source_df(spark, "inventory_transactions", list(rows))

    run = LoadRun.start(warehouse, DAY_1)
    load_dimensions(warehouse, create_shop_extracts(spark), [PRODUCT, STORE], run)
    load_new_movements(warehouse, create_movements({"quantity": 10}), run)
    load_new_movements(
        warehouse, create_movements({"quantity": 10}, {"quantity": 10**6}), run
    )
    add_movements(
        warehouse, create_movements({"quantity": 10**6, "transaction_type": "OUT"}), run
    )
    assert values(warehouse.read(FACT_INVENTORY), "quantity_on_hand") == [(10,)]


def test_late_arriving_movement_preserves_quantity_on_order(spark, warehouse):
    pending_movement = {
        "quantity": 7,
        "created_at": "2023-01-01",
        "transaction_date": None,
    }
    extracts = create_shop_extracts(
        spark, inventory_transactions=[{}, pending_movement]
    )
    run = run_full_load(extracts, warehouse, DAY_1, on_order=True)
    add_movements(
        warehouse, create_source_df(spark, "inventory_transactions", [{}]), run
    )
    stock = values(
        warehouse.read(FACT_INVENTORY), "quantity_on_hand", "quantity_on_order"
    )
    assert stock == [(2, 7)]


def test_published_views_refresh_after_every_commit_type(spark, warehouse, tmp_path):
    def count_view_rows():
        return spark.table("vw_daily_sales").count(), spark.table("fact_sales").count()

    products = [{"product_id": n} for n in (1, 2, 3)]
    orders = dict.fromkeys(("store_orders", "web_orders", "web_order_items"), [{}])
    publish_star(warehouse)
    run_order_load(
        create_shop_extracts(spark, products=products, order_details=[{}], **orders),
        warehouse,
        DAY_1,
    )
    assert count_view_rows() == (1, 1)
    later_extracts = create_shop_extracts(
        spark, products=products, order_details=products[:2], **orders
    )
    run_late_lines_load(later_extracts, warehouse, DAY_2)
    assert count_view_rows() == (2, 2)
    run = run_staged_load(later_extracts, warehouse, DAY_2)
    assert count_view_rows() == (2, 3)
    create_source_df(spark, "order_details", products).write.parquet(
        f"{tmp_path}/order_details"
    )
    stream_order_sales(
        Feed(str(tmp_path), warehouse), later_extracts, run
    ).awaitTermination()
    assert count_view_rows() == (3, 4)
    archive_facts(warehouse, FACT_SALES, DAY_3)
    assert count_view_rows() == (0, 0)
