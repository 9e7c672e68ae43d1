from datetime import date

import pyarrow.parquet as pq
import pytest

from starloom.errors import ConstraintError
from starloom.maintenance import files
from starloom.maintenance.archive import archive_facts, read_with_archive
from starloom.maintenance.late_keys import (
    append_with_known_keys,
    repair_keys,
    restate_keys,
)
from starloom.maintenance.layout import compute_lookup_costs
from starloom.maintenance.statistics import get_statistics_table
from starloom.maintenance.upkeep import compact_receipts, run_maintenance
from starloom.model.derived import (
    FACT_ORDER_LINES,
    FACT_POS,
    FACT_POS_KEYED,
    STG_ORDERS,
)
from starloom.model.star import CUSTOMER, FACT_SALES, STORE
from starloom.operators.joins import lookup
from starloom.plans.dimensions import load_extracts
from starloom.plans.direct_load import run_direct_load
from starloom.plans.marts import write_partitioned_order_lines, load_receipts
from starloom.plans.sales import load_till_sales
from starloom.plans.staged_load import run_staged_load
from starloom.plans.writes import replace_table
from starloom.sources.extracts import Extracts
from tests.shop import (
    DAY_1,
    DAY_2,
    collect_row_counts,
    get_final_plan,
    create_shop_extracts,
    create_source_df,
    values,
)


def receipts(*timestamps):
    return [
        {"transaction_id": n, "transaction_time": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a warehouse with 25 identical January rows in five files and one February row."""
    with warehouse.transaction() as transaction:
        duplicates = (
            create_source_df(spark, "till_sales", [{}] * 25).coalesce(1).repartition(5)
        )
        transaction.append(FACT_POS, duplicates, arranged=True)
        transaction.append(
            FACT_POS, create_source_df(spark, "till_sales", receipts(DAY_1))
        )
    return warehouse


def test_compaction_minimizes_file_count_and_preserves_duplicates(fragmented):
    row_counts = collect_row_counts(fragmented.read(FACT_POS))
    february_df = fragmented.read(FACT_POS, [202302])
    assert files.compact(fragmented, FACT_POS, rows_per_file=10) == 25
    sizes = values(
        files.partition_sizes(fragmented, FACT_POS), "row_count", "file_count"
    )
    assert sizes == [(1, 1), (25, 3)]
    assert collect_row_counts(fragmented.read(FACT_POS)) == row_counts
    assert fragmented.read(FACT_POS, [202302]).inputFiles() == february_df.inputFiles()
    assert files.compact(fragmented, FACT_POS, rows_per_file=10) == 0


def test_compaction_report_shows_file_counts_before_and_after(fragmented):
    assert values(compact_receipts(fragmented, FACT_POS)) == [
        (202301, 25, 1, 25, "250.00", 5, 1),
        (202302, 1, 1, 1, "10.00", 1, 1),
    ]


def test_compaction_that_loses_rows_is_not_committed(fragmented, monkeypatch):
    initial_commit = fragmented.commit
    monkeypatch.setattr(
        files, "lookup", lambda *args: lookup(*args).filter("row_index > 0")
    )
    with pytest.raises(ConstraintError, match="compaction altered"):
        files.compact(fragmented, FACT_POS)
    assert fragmented.commit == initial_commit


def test_archiving_splits_partition_at_midnight_and_is_idempotent(spark, warehouse):
    timestamps = (
        "2022-12-31",
        "2023-01-14 23:59:59.999999",
        "2023-01-15",
        "2023-02-01",
    )
    sales = create_source_df(spark, "till_sales", receipts(*timestamps))
    load_receipts(warehouse, sales)
    assert archive_facts(warehouse, FACT_POS, date(2023, 1, 15)) == 2
    commit_after_archive = warehouse.commit
    assert archive_facts(warehouse, FACT_POS, date(2023, 1, 15)) == 0
    assert load_receipts(warehouse, sales) == 0
    assert warehouse.commit == commit_after_archive
    tiers = values(read_with_archive(warehouse, FACT_POS), "transaction_id", "tier")
    assert tiers == [("0", "archive"), ("1", "archive"), ("2", "live"), ("3", "live")]


def test_key_repair_rewrites_only_partitions_with_resolvable_keys(spark, warehouse):
    extracts = create_shop_extracts(
        spark,
        customers=[{}, {"customer_id": 2, "extract_date": DAY_2}],
        till_sales=[
            {},
            {"customer_id": 2},
            {"customer_id": 9, "transaction_time": DAY_1},
        ],
    )
    load_extracts(warehouse, extracts, [CUSTOMER])
    append_with_known_keys(warehouse, FACT_POS_KEYED, extracts["till_sales"], CUSTOMER)
    assert values(warehouse.read(FACT_POS_KEYED), "customer_key") == [
        (None,),
        (None,),
        (1,),
    ]
    february_files = warehouse.read(FACT_POS_KEYED, [202302]).inputFiles()

    repair_keys(warehouse, FACT_POS_KEYED, CUSTOMER)
    commit_after_repair = warehouse.commit
    repair_keys(warehouse, FACT_POS_KEYED, CUSTOMER)
    assert warehouse.commit == commit_after_repair
    keys = values(
        warehouse.read(FACT_POS_KEYED), "customer_id", "customer_key", "key_repaired"
    )
    assert keys == [(1, 1, False), (2, 2, True), (9, None, False)]
    assert warehouse.read(FACT_POS_KEYED, [202302]).inputFiles() == february_files


def test_restate_keys_skips_other_source_systems_and_anonymous_sales(spark, warehouse):
    extracts = create_shop_extracts(
        spark,
        customers=[{}, {"city": "Quay", "extract_date": DAY_1}],
        till_sales=[{}, {"customer_id": None}],
        web_orders=[{}],
        web_order_items=[{}],
    )
    load_extracts(warehouse, extracts, [CUSTOMER, STORE])
    run = run_staged_load(extracts, warehouse, DAY_2)
    load_till_sales(warehouse, extracts["till_sales"], run)
    assert values(warehouse.read(FACT_SALES), "customer_key") == [(None,), (2,), (3,)]

    restate_keys(warehouse, FACT_SALES, CUSTOMER)
    commit_after_restate = warehouse.commit
    restate_keys(warehouse, FACT_SALES, CUSTOMER)
    assert warehouse.commit == commit_after_restate
    keys = values(warehouse.read(FACT_SALES), "channel", "customer_key")
    assert keys == [("till", None), ("till", 1), ("web", 3)]


def test_star_schema_maintenance_preserves_rows_and_replaces_statistics(
    spark, warehouse
):
    sales = [
        *receipts("2021-06-01", "2023-01-01"),
        {"transaction_id": 5, "sales_amount": "9.00"},
    ]
    run_direct_load(create_shop_extracts(spark, till_sales=sales), warehouse, DAY_1)
    row_counts = collect_row_counts(warehouse.read(FACT_SALES))
    for _ in range(2):
        report = run_maintenance(warehouse, date(2022, 1, 1))
    assert values(report, "tier", "row_count", "orphan_rows", "unbalanced_rows") == [
        ("archive", 1, 0, 0),
        ("live", 2, 0, 1),
    ]
    assert collect_row_counts(warehouse.read_with_archive(FACT_SALES)) == row_counts
    amount_stats = warehouse.read(get_statistics_table(FACT_SALES)).filter(
        "column_name = 'sales_amount'"
    )
    assert values(amount_stats) == [("sales_amount", 2, 0, 2, "9.00", "10.00")]


def test_order_lines_are_clustered_and_support_partition_pruning(
    spark, warehouse, data_dir
):
    write_partitioned_order_lines(warehouse, Extracts(spark, data_dir / "sf0.001"))
    lines = warehouse.read(FACT_ORDER_LINES)
    for file in lines.inputFiles():
        arrow_table = pq.ParquetFile(file.removeprefix("file://")).read(
            ["store_id", "product_id"]
        )
        clustering_keys = [
            tuple(row.values()) for row in arrow_table.drop_null().to_pylist()
        ]
        assert clustering_keys == sorted(clustering_keys)
    plan = get_final_plan(lines.filter("year_month = 202301"))
    assert "= 202301)" in plan.split("PartitionFilters: [")[1].split("]")[0]


def generate_sales(spark, count: int, **expressions: str):
    date_defaults = dict.fromkeys(
        ("transaction_time", "extract_date"), "DATE '2023-01-05'"
    )
    columns = (
        dict.fromkeys(FACT_SALES.required, "1")
        | date_defaults
        | {"sales_key": "id"}
        | expressions
    )
    return spark.range(count).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def test_compaction_enables_data_skipping_consistent_with_row_group_statistics(
    spark, warehouse, scratch
):
    columns = FACT_SALES.looked_up_by
    id_expressions = {name: f"pmod(hash(id, '{name}'), 40) * 1000" for name in columns}
    replace_table(
        warehouse, FACT_SALES, generate_sales(spark, 20_000, **id_expressions)
    )
    assert files.compact(warehouse, FACT_SALES, rows_per_file=300) == 20_000
    assert files.compact(warehouse, FACT_SALES, rows_per_file=300) == 0

    paths = [
        file.removeprefix("file://") for file in warehouse.read(FACT_SALES).inputFiles()
    ]
    row_groups = [
        group
        for path in paths
        for group in pq.read_metadata(path).to_dict()["row_groups"]
    ]
    costs = compute_lookup_costs(
        warehouse, FACT_SALES, columns, "quantity", scratch
    ).collect()
    assert len(costs) == 3 * 40
    for cost in costs:
        column_index = FACT_SALES.columns.index(cost.column_name)
        group_stats = [
            (group["columns"][column_index]["statistics"], group["num_rows"])
            for group in row_groups
        ]
        expected_rows_to_read = sum(
            num_rows
            for stats, num_rows in group_stats
            if stats["min"] <= cost.id <= stats["max"]
        )
        assert (
            cost.row_count <= cost.rows_to_read == expected_rows_to_read < 0.7 * 20_000
        )


def test_compaction_profiles_fact_table_in_one_scan_before_sorting(
    spark, warehouse, monkeypatch
):
    edge_case_columns = {
        "sales_key": "id div 2",
        "store_id": "nullif(id div 2 % 3, 0)",
        "product_id": "7",
    }
    replace_table(warehouse, FACT_SALES, generate_sales(spark, 12, **edge_case_columns))
    row_counts = collect_row_counts(warehouse.read(FACT_SALES))
    old_files = set(warehouse.read(FACT_SALES).inputFiles())
    scan_flags = []
    dataframe_class = type(spark.range(0))
    original_collect = dataframe_class.collect
    original_save = files.ScratchSpace.save

    def record_scan(df):
        scan_flags.append(not old_files.isdisjoint(df.inputFiles()))
        return df

    monkeypatch.setattr(
        dataframe_class, "collect", lambda df: original_collect(record_scan(df))
    )
    monkeypatch.setattr(
        files.ScratchSpace,
        "save",
        lambda scratch, df: original_save(scratch, record_scan(df)),
    )
    assert files.compact(warehouse, FACT_SALES) == 12
    assert collect_row_counts(warehouse.read(FACT_SALES)) == row_counts
    assert sum(scan_flags) == 1


def test_compaction_sorts_only_partitions_with_new_data_or_oversized_files(
    spark, warehouse
):
    def append_sales(count: int, day: date) -> None:
        with warehouse.transaction() as transaction:
            sales = generate_sales(spark, count, transaction_time=f"DATE '{day}'")
            transaction.append(FACT_SALES, sales)

    assert files.compact(warehouse, FACT_SALES) == 0
    append_sales(9, date(2023, 1, 1))
    append_sales(2, DAY_1)
    assert files.compact(warehouse, FACT_SALES) == 11
    append_sales(1, DAY_2)
    assert files.compact(warehouse, FACT_SALES, rows_per_file=5) == 10


@pytest.mark.parametrize("column", ["quantity", "year_month"])
def test_z_ordering_that_changes_values_or_partitions_is_not_committed(
    spark, warehouse, monkeypatch, column
):
    replace_table(
        warehouse, FACT_SALES, generate_sales(spark, 2, year_month="202301 + id")
    )
    initial_commit = warehouse.commit
    original_z_order = files.in_z_order

    def faulty_z_order(*args):
        df = original_z_order(*args)
        # Deliberately corrupt the two rows by swapping their partitions or changing their quantity.
        return df.withColumn(column, 202302 - df.sales_key)

    monkeypatch.setattr(files, "in_z_order", faulty_z_order)
    with pytest.raises(ConstraintError, match="compaction altered"):
        files.compact(warehouse, FACT_SALES)
    assert warehouse.commit == initial_commit


def test_compacts_unpartitioned_table(spark, warehouse):
    with warehouse.transaction() as transaction:
        for _ in range(3):
            transaction.append(STG_ORDERS, create_source_df(spark, "web_orders", [{}]))
    assert files.compact(warehouse, STG_ORDERS) == 3
    assert values(files.partition_sizes(warehouse, STG_ORDERS), "file_count") == [(1,)]


def test_archiving_whole_partitions_is_metadata_only(fragmented):
    january_files = sorted(fragmented.read(FACT_POS, [202301]).inputFiles())
    assert archive_facts(fragmented, FACT_POS, DAY_1) == 25
    assert sorted(fragmented.read(FACT_POS.archive).inputFiles()) == january_files
    assert fragmented.unused_folders() == []


def test_star_schema_key_repair_distinguishes_web_and_retail_ids(spark, warehouse):
    load_extracts(warehouse, create_shop_extracts(spark), [CUSTOMER])
    unresolved_sales = generate_sales(
        spark, 2, channel="if(id = 0, 'till', 'web')", customer_id="1"
    )
    replace_table(warehouse, FACT_SALES, unresolved_sales)
    repair_keys(warehouse, FACT_SALES, CUSTOMER)
    keys = values(warehouse.read(FACT_SALES), "channel", "customer_key")
    assert keys == [("till", 1), ("web", None)]
