"""Test that loads and reports shuffle only keys and required columns instead of full fact rows."""

import re

import pytest

from starloom.maintenance.layout import in_z_order
from starloom.model.derived import REJECTED_SALES
from starloom.model.star import FACT_SALES
from starloom.model.table import Field, Table
from starloom.operators.constraints import flag_orphans
from starloom.plans import sales
from starloom.plans.full_load import run_order_load
from starloom.plans.sales import IncrementalStrategy
from starloom.reports.star import WarehouseStarSchema
from starloom.reports.views import sales_analysis, sales_by_load_run
from starloom.sources.warehouse import Warehouse
from tests.comparing import physical_plan
from tests.shop import DAY_1, DAY_2, create_shop_extracts, values

SOURCE_DATA = {
    "customers": [{}, {"customer_id": 2}],
    "store_orders": [{}, {"order_id": 2, "customer_id": 2}],
    "order_details": [{"discount": "0.25"}, {"order_id": 2, "quantity": 2}],
}


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def shuffled_columns(df, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\s+Input \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_same_name_customers_are_grouped_without_shuffling_names(
    shuffling, tmp_path, capsys
):
    warehouse = Warehouse(shuffling, tmp_path)
    run_order_load(create_shop_extracts(shuffling, **SOURCE_DATA), warehouse, DAY_1)
    report_df = sales_analysis(WarehouseStarSchema(warehouse))
    labels = ("Phone", "Gadgets", "Ada Moss", "Harbour")
    assert values(report_df) == [(2023, "January  ", *labels, 3, "27.50", "8.25")]
    shuffles = shuffled_columns(report_df.groupBy("year").sum("total_quantity"), capsys)
    fact_shuffle_columns = set().union(
        *(columns for columns in shuffles if "year" in columns)
    )
    assert fact_shuffle_columns and not fact_shuffle_columns & {
        "product_name",
        "customer_name",
    }
    assert {"product_label", "customer_label"} <= fact_shuffle_columns


def test_surrogate_key_sort_excludes_amount_columns(spark, warehouse, written_plans):
    run_order_load(create_shop_extracts(spark, **SOURCE_DATA), warehouse, DAY_1)
    scans = re.findall(
        r"FileScan parquet \[([^]]*_place[^]]*)\]", "".join(written_plans)
    )
    assert any("quantity" in scan for scan in scans)
    assert not any("sales_amount" in scan for scan in scans)
    facts = values(
        warehouse.read(FACT_SALES), "sales_key", "sales_amount", "cost_amount"
    )
    assert facts == [(1, "7.50", "7.00"), (2, "20.00", "14.00")]


@pytest.mark.parametrize(
    ("guard", "added"),
    [
        (IncrementalStrategy.NEW_ORDERS, [(3, 3, 1)]),
        (IncrementalStrategy.NEW_LINES, [(3, 2, 2), (4, 3, 1)]),
        (IncrementalStrategy.LATE_LINES, [(3, 2, 2)]),
    ],
)
def test_full_order_lines_are_not_joined_to_fact_table(
    spark, warehouse, monkeypatch, guard, added
):
    run_order_load(create_shop_extracts(spark, **SOURCE_DATA), warehouse, DAY_1)
    input_files = []
    original_assign_keys = sales.assign_keys

    def spy(lines_df, *args, **kwargs):
        input_files.extend(lines_df.inputFiles())
        return original_assign_keys(lines_df, *args, **kwargs)

    monkeypatch.setattr(sales, "assign_keys", spy)
    incremental_data = {
        "store_orders": [*SOURCE_DATA["store_orders"], {"order_id": 3}],
        "order_details": [
            {"order_id": 2},
            {"order_id": 2, "product_id": 2},
            {"order_id": 3},
        ],
    }
    run_order_load(
        create_shop_extracts(spark, **SOURCE_DATA | incremental_data),
        warehouse,
        DAY_2,
        guard,
    )
    new_facts_df = warehouse.read(FACT_SALES).filter("load_run = 2")
    assert values(new_facts_df, "sales_key", "order_id", "product_id") == added
    assert input_files and not any("/fact_sales/" in file for file in input_files)


def test_z_order_bucketing_avoids_higher_order_functions(spark):
    fields = (Field("id", "bigint"), Field("absent", "bigint"))
    table = Table("ids", fields, key=("id",), looked_up_by=("absent", "id"))
    z_ordered_df = in_z_order(
        spark.range(256).selectExpr("id", "bigint(NULL) AS absent"), table, 2
    )
    assert "lambdafunction" not in physical_plan(z_ordered_df)
    assert values(z_ordered_df, "id", "curve") == [
        (n, int(f"{n:b}", 4)) for n in range(256)
    ]


def test_flag_orphans_joins_only_on_violated_foreign_keys(shuffling):
    df = shuffling.range(4).selectExpr("id AS sound", "nullif(id, 3) AS broken")
    flagged_df = flag_orphans(
        df, {"sound": shuffling.range(4), "broken": shuffling.range(2)}
    )
    assert physical_plan(flagged_df).count("Join ") == 1
    assert values(flagged_df) == [
        (0, 0, False),
        (1, 1, False),
        (2, 2, True),
        (3, None, False),
    ]


def test_resolving_rejects_groups_only_retried_lines(spark, warehouse, monkeypatch):
    run_order_load(
        create_shop_extracts(spark, order_details=SOURCE_DATA["order_details"][:1]),
        warehouse,
        DAY_1,
    )
    grouped_order_ids = []
    original_found_in = sales.found_in

    def spy(df, other_df, *args, **kwargs):
        if "resolved" in df.columns:
            grouped_order_ids.extend(values(other_df, "order_id"))
        return original_found_in(df, other_df, *args, **kwargs)

    monkeypatch.setattr(sales, "found_in", spy)
    run_order_load(
        create_shop_extracts(spark, **SOURCE_DATA),
        warehouse,
        DAY_2,
        IncrementalStrategy.NEW_LINES,
    )
    assert grouped_order_ids == [(1,)]
    assert values(warehouse.read(REJECTED_SALES), "order_id", "resolved_run") == [
        (1, 2)
    ]


def test_sales_by_load_run_does_not_shuffle_transaction_time(
    shuffling, tmp_path, capsys
):
    warehouse = Warehouse(shuffling, tmp_path)
    run_order_load(create_shop_extracts(shuffling, **SOURCE_DATA), warehouse, DAY_1)
    report_df = sales_by_load_run(WarehouseStarSchema(warehouse))
    shuffled = set().union(*shuffled_columns(report_df, capsys))
    assert "quantity" in shuffled and "transaction_time" not in shuffled
    assert values(report_df) == [(1, 2023, "Gadgets", None, 2, 3, "27.50")]
