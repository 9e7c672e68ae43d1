from datetime import date
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.model.derived import HOURLY_SALES, LOAD_AUDIT
from starloom.model.star import FACT_INVENTORY, FACT_SALES
from starloom.queries.catalog import expected_sql
from tests.comparing import assert_matches_sql
from tests.shop import create_shop_extracts, create_source_df, values


@pytest.fixture
def source(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def places(source, warehouse):
    return ["--source", str(source), "--warehouse", warehouse.root]


def list_data_files(*directories: str) -> set[str]:
    return {
        f"file://{file}"
        for directory in directories
        for file in Path(directory).rglob("*.parquet")
    }


def test_load_query_and_maintain(spark, source, warehouse, places, tmp_path, capsys):
    assert (
        main(
            ["load", "full", *places, "--day", "2026-04-01", "--years", "2020", "2025"]
        )
        == 0
    )
    steps = values(warehouse.read(LOAD_AUDIT), "step")
    assert steps == [("dimensions",), ("fact_inventory",), ("fact_sales",)]

    output_path = str(tmp_path / "report")
    statement = "SELECT * FROM vw_sales_analysis"
    assert (
        main(["sql", statement, "--warehouse", warehouse.root, "--output", output_path])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), expected_sql("sales_analysis"), source
    )

    assert main(["sizes", "--warehouse", warehouse.root, "--show", "1"]) == 0
    assert "fact_inventory" in capsys.readouterr().out

    assert (
        main(["maintain", "--warehouse", warehouse.root, "--cutoff", "2025-12-01"]) == 0
    )
    assert (
        warehouse.partitions(FACT_SALES)
        == warehouse.partitions(FACT_INVENTORY)
        == {202512}
    )
    assert "unbalanced_rows" in capsys.readouterr().out

    assert main(["unused", "--warehouse", warehouse.root, "--days", "0"]) == 0
    unused_files = list_data_files(*capsys.readouterr().out.splitlines())
    used_files = {
        file for df in warehouse.read_all().values() for file in df.inputFiles()
    }
    assert unused_files and unused_files == list_data_files(warehouse.root) - used_files


def test_default_load_accepts_same_day_sale(spark, warehouse, tmp_path):
    for name, df in create_shop_extracts(
        spark, till_sales=[{"transaction_time": date.today()}]
    ).frames.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert (
        main(
            ["load", "direct", "--source", str(tmp_path), "--warehouse", warehouse.root]
        )
        == 0
    )
    assert warehouse.read(FACT_SALES).count() == 1


def test_failed_quality_check_aborts_load(warehouse, places):
    assert main(["load", "full", *places, "--require", "primary_key"]) == 1
    assert not warehouse.has_rows(FACT_SALES)
    assert main(["check", *places, "--only", "primary_key"]) == 1


def test_stream_processes_available_files_and_exits(spark, warehouse, places, tmp_path):
    create_source_df(spark, "till_sales", [{}]).write.parquet(
        str(tmp_path / "inbox" / "till_sales")
    )
    assert (
        main(["stream", "hourly-sales", *places, "--inbox", str(tmp_path / "inbox")])
        == 0
    )
    assert values(warehouse.read(HOURLY_SALES), "total_sales") == [("10.00",)]


def test_named_query_prints_results(spark, source, capsys):
    assert (
        main(
            ["query", "sales_by_category_month", "--source", str(source), "--show", "1"]
        )
        == 0
    )
    assert "April" in capsys.readouterr().out
