from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom.model.derived import (
    HOURLY_SALES,
    REJECTED_INVENTORY,
    REJECTED_SALES,
    STOCK_LEVELS,
)
from starloom.model.star import FACT_INVENTORY, FACT_SALES, PRODUCT, STORE
from starloom.plans.dimensions import load_dimensions
from starloom.plans.full_load import ORDER_DIMENSIONS
from starloom.plans.run import LoadRun
from starloom.streaming import runner, star
from starloom.streaming.staging import PAIRED_ITEMS, stream_paired_items
from starloom.streaming.totals import stream_hourly_sales, stream_stock_levels
from tests.shop import DAY_1, DAY_2, create_shop_extracts, create_source_df, values

RUN = LoadRun(1, DAY_1)


@pytest.fixture
def feed(warehouse, tmp_path):
    return runner.Feed(str(tmp_path / "inbox"), warehouse)


@pytest.fixture
def deliver(spark, feed):
    """Return a helper that writes rows to the input directory and runs a stream to completion."""

    def run_stream(start_stream, **tables):
        for name, rows in tables.items():
            batch_df = create_source_df(spark, name, rows).coalesce(1)
            batch_df.write.mode("append").parquet(f"{feed.inbox}/{name}")
        start_stream(feed).awaitTermination()

    return run_stream


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like `deliver`, but the stream fails after the warehouse commit and before checkpointing."""
    original_commit_batch = runner.commit_batch

    def commit_then_fail(*args):
        original_commit_batch(*args)
        raise RuntimeError("made-up crash")

    def run_stream(start_stream, **tables):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(runner, "commit_batch", commit_then_fail)
            deliver(start_stream, **tables)

    return run_stream


def test_order_lines_load_exactly_once_across_batches(spark, warehouse, deliver):
    extracts = create_shop_extracts(
        spark, store_orders=[{}, {"order_id": 2, "order_date": "2020-01-01"}]
    )
    load_dimensions(warehouse, extracts, ORDER_DIMENSIONS, RUN)
    start_stream = partial(star.stream_order_sales, extracts=extracts, run=RUN)
    first_batch = [{}, {"product_id": 9}]
    deliver(start_stream, order_details=first_batch)
    deliver(
        start_stream, order_details=[*first_batch, {"product_id": 2}, {"order_id": 2}]
    )
    facts = values(warehouse.read(FACT_SALES), "sales_key", "order_id", "product_id")
    assert facts == [(1, 1, 1), (2, 2, 1), (3, 1, 2)]
    assert values(warehouse.read(REJECTED_SALES), "product_id", "reasons") == [
        (9, "product")
    ]


def test_daily_inventory_fact_is_excluded_while_stock_value_overflows(
    spark, warehouse, deliver, deliver_and_crash
):
    load_dimensions(warehouse, create_shop_extracts(spark), [PRODUCT, STORE], RUN)
    start_stream = partial(star.stream_inventory, run=RUN)
    deliver_and_crash(start_stream, inventory_transactions=[{"quantity": 2}])
    deliver(start_stream, inventory_transactions=[{"quantity": 10**9}])
    assert not warehouse.has_rows(FACT_INVENTORY)
    deliver(
        start_stream,
        inventory_transactions=[{"quantity": 10**9, "transaction_type": "OUT"}],
    )
    facts = values(warehouse.read(FACT_INVENTORY), "quantity_received", "stock_value")
    assert facts == [(10**9 + 2, "1399.98")]
    assert not warehouse.has_rows(REJECTED_INVENTORY)


def test_extract_can_span_batches_but_cannot_arrive_out_of_order(
    spark, warehouse, deliver
):
    start_stream = partial(
        star.stream_dimension, extracts=create_shop_extracts(spark), dimension=PRODUCT
    )
    deliver(start_stream, products=[{}, {"product_id": 2, "extract_date": DAY_2}])
    deliver(start_stream, products=[{"unit_price": "11.00", "extract_date": DAY_2}])
    with pytest.raises(StreamingQueryException, match="LoadOrderError"):
        deliver(start_stream, products=[{"unit_price": "12.00", "extract_date": DAY_1}])
    versions = values(
        warehouse.read(PRODUCT.table), "product_key", "product_id", "is_current"
    )
    assert versions == [(1, 1, False), (2, 2, True), (3, 1, True)]


def test_replayed_sales_batch_is_not_double_counted(
    warehouse, deliver, deliver_and_crash
):
    deliver_and_crash(stream_hourly_sales, till_sales=[{"store_id": None}])
    deliver(stream_hourly_sales, till_sales=[{"store_id": None, "extract_date": DAY_2}])
    assert values(warehouse.read(HOURLY_SALES), "line_count", "late_lines") == [(2, 1)]


def test_stock_levels_handle_replay_and_late_movements(
    warehouse, deliver, deliver_and_crash
):
    recent_movement = {"transaction_id": 1, "quantity": 5, "transaction_date": DAY_2}
    late_movement = {"transaction_id": 2, "quantity": 5, "transaction_type": "OUT"}
    deliver_and_crash(stream_stock_levels, inventory_transactions=[recent_movement])
    deliver(stream_stock_levels, inventory_transactions=[late_movement])
    assert values(warehouse.read(STOCK_LEVELS)) == [
        (1, 1, 0, 2, True, "2023-03-01 00:00:00", 1)
    ]


@pytest.mark.parametrize(
    ("table", "start", "source"),
    [
        (HOURLY_SALES, stream_hourly_sales, "till_sales"),
        (STOCK_LEVELS, stream_stock_levels, "inventory_transactions"),
        (
            REJECTED_INVENTORY,
            partial(star.stream_inventory, run=RUN),
            "inventory_transactions",
        ),
    ],
    ids=["hourly sales", "stock levels", "rejected inventory"],
)
def test_batch_does_not_rewrite_unaffected_partitions(
    warehouse, deliver, table, start, source
):
    deliver(start, **{source: [{}]})
    initial_files = set(warehouse.read(table).inputFiles())
    other_partition_row = {
        "store_id": 2,
        "transaction_time": DAY_1,
        "transaction_date": DAY_1,
    }
    deliver(start, **{source: [other_partition_row]})
    assert initial_files and initial_files < set(warehouse.read(table).inputFiles())


def test_stream_join_matches_items_within_ninety_days_of_order(
    warehouse, deliver, deliver_and_crash
):
    def create_row(day_offset, order_id):
        return {
            "order_id": order_id,
            "extract_date": date(2023, 1, 1) + timedelta(day_offset),
        }

    start_stream = stream_paired_items
    deliver(
        start_stream,
        web_orders=[create_row(0, 1)],
        web_order_items=[create_row(0, 2), create_row(0, 3), create_row(0, None)],
    )
    deliver_and_crash(
        start_stream,
        web_orders=[create_row(90, 2)],
        web_order_items=[create_row(90, 1)],
    )
    deliver(
        start_stream,
        web_orders=[create_row(91, 3)],
        web_order_items=[create_row(90, 1), create_row(91, 1)],
    )
    matched = values(warehouse.read(PAIRED_ITEMS), "order_id", "paired_on")
    assert matched == [(1, "2023-04-01"), (1, "2023-04-01"), (2, "2023-04-01")]


def test_stream_join_evicts_expired_orders_from_state(spark, feed):
    evicted_count = 0
    for year in (2021, 2022, 2023):
        for name in ("web_orders", "web_order_items"):
            batch_df = create_source_df(
                spark, name, [{"order_id": year, "extract_date": date(year, 1, 1)}]
            )
            batch_df.write.mode("append").parquet(f"{feed.inbox}/{name}")
        query = stream_paired_items(feed, lanes=1)
        query.awaitTermination()
        evicted_count += query.lastProgress["stateOperators"][0]["numRowsRemoved"]
    assert evicted_count == 2


def test_state_partitions_are_configured_in_cloned_session(spark, warehouse):
    session = runner.Feed("inbox", warehouse, state_partitions=3).stateful_session()
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    assert (session.conf.get(partitions_key), spark.conf.get(partitions_key)) == (
        "3",
        "8",
    )
    assert session.conf.get(timezone_key) == spark.conf.get(timezone_key)


def test_long_running_stream_limits_files_per_batch(spark, warehouse, tmp_path):
    feed = runner.Feed(
        str(tmp_path), warehouse, files_per_batch=1, interval="0 seconds"
    )
    create_source_df(spark, "till_sales", [{}, {}]).write.parquet(
        f"{feed.inbox}/till_sales"
    )
    query = stream_hourly_sales(feed)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert warehouse.commit.number == 2
    assert values(warehouse.read(HOURLY_SALES), "line_count") == [(2,)]
