"""Tests that jobs collect the metrics they need in existing passes, without redundant scans."""

from datetime import date

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from starloom.errors import ConstraintError
from starloom.maintenance.archive import archive_facts
from starloom.model.derived import RECEIVED_ORDERS, REJECTED_INVENTORY, REJECTED_SALES
from starloom.model.star import DIM_CUSTOMER, FACT_INVENTORY, FACT_SALES
from starloom.plans import integrity
from starloom.plans.arrivals import take_arrivals
from starloom.plans.full_load import ORDER_DIMENSIONS, run_full_load, run_order_load
from starloom.plans.nightly_load import run_nightly_load
from starloom.plans.run import LoadRun
from starloom.plans.sales import IncrementalStrategy
from starloom.queries import recovery
from starloom.sources.scratch import ScratchSpace
from tests.comparing import physical_plan
from tests.shop import (
    DAY_1,
    DAY_2,
    DAY_3,
    MASTER_DATA,
    create_shop_extracts,
    create_source_df,
    values,
)

SOURCE_DATA = {
    "store_orders": [{"order_date": "2022-12-30"}, {"order_id": 2}],
    "order_details": [{}, {"order_id": 2}],
    "inventory_transactions": [{}],
}


def with_scan_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a copy of the DataFrame and an accumulator that counts how often it is scanned."""
    spark = rows.sparkSession
    scan_counter = spark.sparkContext.accumulator(0)

    def count_scan(partition):
        scan_counter.add(1)
        return partition

    instrumented_rdd = spark.sparkContext.parallelize(rows.collect(), 1).mapPartitions(
        count_scan
    )
    return spark.createDataFrame(instrumented_rdd, rows.schema), scan_counter


@pytest.fixture
def saved(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to a scratch directory."""
    saved_dfs, original_save = [], ScratchSpace.save

    def record_save(scratch: ScratchSpace, rows: DataFrame) -> DataFrame:
        saved_dfs.append(rows)
        return original_save(scratch, rows)

    monkeypatch.setattr(ScratchSpace, "save", record_save)
    return saved_dfs


def reads_sales(rows: DataFrame) -> bool:
    return any(f"/{FACT_SALES.name}/" in file for file in rows.inputFiles())


def test_nightly_load_scans_each_incremental_source_once(spark, warehouse):
    extracts = create_shop_extracts(spark, **SOURCE_DATA)
    sources = [*SOURCE_DATA, *(dimension.source for dimension in ORDER_DIMENSIONS)]
    for run_date in (DAY_1, DAY_2):
        source_dfs, scan_counters = {}, {}
        for name in sources:
            source_dfs[name], scan_counters[name] = with_scan_counter(extracts[name])
        run_nightly_load(extracts.with_frames(**source_dfs), warehouse, run_date)
        assert {
            name: counter.value for name, counter in scan_counters.items()
        } == dict.fromkeys(sources, 1)
    assert values(warehouse.read(FACT_SALES), "order_id", "load_run") == [
        (1, 1),
        (2, 1),
    ]
    source_suffixes = (".received", ".new_lines")
    watermarks = [
        day
        for name, day in warehouse.commit.marks.items()
        if name.endswith(source_suffixes)
    ]
    assert watermarks == ["2023-01-03"] * len(sources)


def test_redelivered_lines_are_detected_in_one_pass(spark, warehouse, saved):
    run_order_load(
        create_shop_extracts(spark, **SOURCE_DATA),
        warehouse,
        DAY_1,
        IncrementalStrategy.NEW_LINES,
    )
    overrides = {"order_details": [*SOURCE_DATA["order_details"], {"product_id": 2}]}
    saved.clear()
    run_order_load(
        create_shop_extracts(spark, **SOURCE_DATA | overrides),
        warehouse,
        DAY_2,
        IncrementalStrategy.NEW_LINES,
    )
    assert sum(map(reads_sales, saved)) == 1
    [numbered_df] = [df for df in saved if {"_place", "order_id"} <= set(df.columns)]
    assert physical_plan(numbered_df).count("FileScan") == 2
    inserted_df = warehouse.read(FACT_SALES).filter("load_run = 2")
    assert values(inserted_df, "sales_key", "order_id", "product_id") == [(3, 1, 2)]


@pytest.mark.parametrize("kept", ["true", "false", "order_id < 0"])
@pytest.mark.parametrize(
    ("days", "mark"),
    [([DAY_1, None, DAY_2, DAY_2], "2023-03-01"), ([None], None), ([], None)],
)
def test_watermark_tracks_incoming_rows_regardless_of_downstream_filter(
    warehouse, scratch, kept, days, mark
):
    lines_df = create_source_df(
        warehouse.spark, "order_details", [{"extract_date": day} for day in days]
    )
    with warehouse.transaction() as transaction, take_arrivals(
        transaction, "m", lines_df
    ) as incoming_df:
        scratch.save(incoming_df.filter(kept).distinct())
    assert warehouse.mark("m") == mark


def test_nightly_load_handles_duplicates_null_ids_and_empty_extracts(spark, warehouse):
    def run_load(run_date, **tables):
        dated_tables = {
            name: [row | {"extract_date": run_date} for row in rows]
            for name, rows in tables.items()
        }
        empty_tables = {name: [] for name in MASTER_DATA if name != "categories"}
        run_nightly_load(
            create_shop_extracts(spark, **empty_tables | dated_tables),
            warehouse,
            run_date,
        )

    lines = [{}, {}, {"order_id": None}, {"product_id": None}]
    movements = [{}, {"transaction_id": 2, "store_id": None}]
    first_batch = {
        "store_orders": [{}],
        "order_details": lines,
        "inventory_transactions": movements,
    }
    run_load(DAY_1, **MASTER_DATA, **first_batch)
    second_batch_lines = [{}, {"discount": None}, {"product_id": 2}, {"product_id": 2}]
    run_load(DAY_2, store_orders=[{}], order_details=second_batch_lines)
    tables_before = warehouse.commit.tables
    run_load(DAY_3)

    assert warehouse.commit.tables == tables_before
    assert warehouse.mark("received_orders.received") == "2023-03-01"
    assert warehouse.mark("fact_sales.order_details.new_lines") == "2023-03-01"
    assert (
        warehouse.read(RECEIVED_ORDERS).count()
        == warehouse.read(FACT_INVENTORY).count()
        == 1
    )
    facts = values(warehouse.read(FACT_SALES), "sales_key", "product_id", "load_run")
    assert facts == [(1, 1, 1), (2, 2, 2)]
    assert values(
        warehouse.read(REJECTED_SALES), "order_id", "product_id", "reasons"
    ) == [
        (None, 1, "order"),
        (1, None, "product"),
        (1, 1, "discount"),
    ]
    assert values(warehouse.read(REJECTED_INVENTORY), "store_id", "reasons") == [
        (None, "store")
    ]


def test_restart_materializes_full_rows_only_for_key_assignment(
    spark, warehouse, saved
):
    failure_hook = recovery.fail_after("fact_sales before 2023-01-01")
    with pytest.raises(recovery.InjectedFailure):
        run_full_load(
            create_shop_extracts(spark, **SOURCE_DATA),
            warehouse,
            DAY_1,
            [date(2023, 1, 1)],
            on_step=failure_hook,
        )
    archive_facts(warehouse, FACT_SALES, date(2023, 1, 1))

    edge_case_lines = [
        {},
        {"order_id": 2},
        {"product_id": 2},
        {"product_id": None},
        {"order_id": None},
    ]
    overrides = {
        "store_orders": [
            *SOURCE_DATA["store_orders"],
            SOURCE_DATA["store_orders"][0],
            {"order_id": None},
        ],
        "order_details": [*SOURCE_DATA["order_details"], *edge_case_lines],
    }
    saved.clear()
    run_full_load(
        create_shop_extracts(spark, **SOURCE_DATA | overrides), warehouse, DAY_1
    )
    facts_df = warehouse.read_with_archive(FACT_SALES)
    assert values(facts_df, "sales_key", "order_id", "product_id") == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    rejected = values(warehouse.read(REJECTED_SALES), "order_id", "reasons")
    assert rejected == [(None, "order"), (1, "product"), (1, "product")]
    assert sum("discount" in df.columns for df in saved) == 1


@pytest.mark.parametrize(
    ("count_reads", "told"), [(True, (2, 1)), (False, (None, None))]
)
def test_step_counts_input_rows_only_when_enabled(spark, count_reads, told):
    (input_df, scan_counter), steps = with_scan_counter(spark.range(2)), []
    LoadRun(1, DAY_1, on_step=steps.append, count_reads=count_reads).step(
        "any", lambda: 1, input_df
    )
    assert [(step.rows_read, step.rows_dropped) for step in steps] == [told]
    assert scan_counter.value == int(count_reads)


@pytest.mark.parametrize("damaged", [False, True])
def test_full_restart_rescans_sales_only_when_orphan_keys_exist(
    spark, monkeypatch, damaged
):
    checked_dfs = []
    original_require_none = integrity.require_none

    def patched_full_load(extracts, warehouse, *args, **kwargs):
        run_full_load(extracts, warehouse, *args, **kwargs)
        if damaged:
            with warehouse.transaction() as transaction:
                transaction.truncate(DIM_CUSTOMER)
        checked_dfs.clear()

    def record_check(violations, problem):
        checked_dfs.append(violations)
        original_require_none(violations, problem)

    monkeypatch.setattr(
        recovery, "Extracts", lambda *_: create_shop_extracts(spark, **SOURCE_DATA)
    )
    monkeypatch.setattr(recovery, "run_full_load", patched_full_load)
    monkeypatch.setattr(integrity, "require_none", record_check)
    if damaged:
        with pytest.raises(
            ConstraintError, match="fact_sales has keys that are in no dimension"
        ):
            recovery.etl_full_restart(spark, "")
    else:
        report_df = recovery.etl_full_restart(spark, "")
        assert values(report_df, "fact_rows", "dangling_rows") == [(1, 0), (1, 0)]
    assert len(checked_dfs) == 2 and any(map(reads_sales, checked_dfs)) == damaged
