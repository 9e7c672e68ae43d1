"""Test that sketch estimates match exact results within their stated error bounds."""

import pytest

from starloom.model.source import SOURCE_TABLES
from starloom.operators import sketches
from starloom.queries import estimates
from starloom.sources.extracts import Extracts
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparing import connect_duckdb, physical_plan


@pytest.fixture
def spark(spark, monkeypatch):
    """Return the session with inputs split into many partitions and sketch merge groups."""
    original_getitem = Extracts.__getitem__
    monkeypatch.setattr(
        Extracts, "__getitem__", lambda *args: original_getitem(*args).repartition(12)
    )
    monkeypatch.setattr(sketches, "TASKS_PER_LANE", 3)
    return spark


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    tables = generate_edge_case_tables(seed=2) if request.param == "awkward" else {}
    return str(write_tables(tmp_path_factory.mktemp(request.param), tables))


@pytest.fixture
def exact(folder):
    connection = connect_duckdb(folder)
    return lambda sql: connection.sql(sql).fetchall()


def approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2 if true_count else 0)


def test_approx_table_statistics(spark, folder, exact):
    actual = estimates.table_statistics_approx(spark, folder).collect()
    tables = ("order_details", "store_orders", "inventory_transactions")
    assert len(actual) == sum(len(SOURCE_TABLES[name].fields) for name in tables)
    for table, column, row_count, null_count, distinct_estimate in actual:
        [(total_count, non_null_count, distinct_count)] = exact(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert (row_count, null_count, distinct_estimate) == (
            total_count,
            total_count - non_null_count,
            approx_count(distinct_count),
        )


def test_approx_quantiles(spark, folder, exact):
    amounts_by_group = {
        (all_stores, store_id): amounts
        for all_stores, store_id, amounts in exact(
            "SELECT grouping(store_id) = 1, store_id, list_sort(list(sales_amount))"
            " FROM till_sales GROUP BY ROLLUP (store_id) HAVING count(*) > 0"
        )
    }
    actual = estimates.sales_amount_quantiles(spark, folder).collect()
    assert len(actual) == 7 * len(amounts_by_group)
    for all_stores, store_id, percentile, row_count, amount in actual:
        amounts = amounts_by_group[all_stores, store_id]
        min_rank = amounts.index(amount) + 1
        tolerance = 0.001 * row_count + 1
        assert row_count == len(amounts)
        assert (
            min_rank - tolerance
            <= row_count * percentile / 100
            <= min_rank + amounts.count(amount) - 1 + tolerance
        )


def test_approx_frequent_keys(spark, folder, exact):
    actual = estimates.frequent_keys_approx(spark, folder).collect()
    for table, columns in estimates.KEY_COLUMNS.items():
        for column in columns:
            counts = dict(
                exact(f"SELECT {column}, count({column}) FROM {table} GROUP BY 1")
            )
            non_null_count = sum(counts.values())
            reported = {row.id: row for row in actual if row[:2] == (table, column)}
            assert {
                key for key, n in counts.items() if n >= 0.01 * non_null_count
            } <= set(reported)
            for key, row in reported.items():
                assert counts[key] >= 0.005 * non_null_count
                assert row.non_null_rows == non_null_count
                assert row.estimated_rows == pytest.approx(
                    counts[key], abs=0.005 * non_null_count
                )


def test_approx_distinct_customers(spark, folder, exact):
    expected = exact("""
        SELECT
            ['store_month', 'store_year', 'year', 'all'][1 + bit_count(grouping(store_id, y, m))],
            store_id, y, m, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT store_id, customer_id, year(order_date) AS y, month(order_date) AS m
            FROM store_orders
            UNION ALL
            SELECT store_id, customer_id, year(transaction_time), month(transaction_time)
            FROM till_sales
        )
        WHERE y BETWEEN 2020 AND 2025 AND store_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ROLLUP (y, store_id, m) HAVING count(*) > 0
        """)
    rollup_rows = estimates.distinct_customers_approx(spark, folder).collect()
    actual = {row[:4]: row[4:] for row in rollup_rows}
    assert actual == {row[:4]: (row[4], approx_count(row[5])) for row in expected}


def test_scans_are_not_coalesced(spark, data_dir, written_plans):
    queries = (
        estimates.table_statistics_approx,
        estimates.sales_amount_quantiles,
        estimates.frequent_keys_approx,
        estimates.distinct_customers_approx,
    )
    plans = [
        physical_plan(query(spark, str(data_dir / "sf0.001"))) for query in queries
    ]
    assert not any("Coalesce " in plan for plan in plans + written_plans)
