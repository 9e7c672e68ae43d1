"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr
from starloom.queries.catalog import SQL_FOLDER, all_queries, expected_sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql, assert_scalable, physical_plan

QUERIES = all_queries()
QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if expected_sql(name)]
ORDERED_QUERIES = {
    "sales_by_category_month",
    "customer_purchases",
    "sort_multi_key",
    "sort_desc_aggregate",
}

# Columns the reference SQL cannot reproduce, each with an invariant over the whole result.
NONDETERMINISTIC_COLUMNS = {
    "dim_product_stream": {"product_key": "count(DISTINCT product_key) = count(*)"},
    "star_direct_load": {"sales_key": "count(DISTINCT sales_key) = count(*)"},
    "star_key_skipping": {
        "rows_to_read": "count_if(rows_to_read >= row_count) = count(*)"
    },
    "etl_load_audit": {"seconds": "count_if(seconds >= 0) = count(*)"},
    "table_size_report": {
        "file_count": "count_if(file_count > 0) = count(*)",
        "size_bytes": "count_if(size_bytes > 0) = count(*)",
        "size_text": "count_if(size_text RLIKE '^[0-9.]+ (bytes|kB|MB)$') = count(*)",
    },
}


def compare(spark, name: str, folder) -> None:
    result_df = QUERIES[name](spark.newSession(), str(folder))
    column_invariants = NONDETERMINISTIC_COLUMNS.get(name, {})
    assert_matches_sql(
        result_df,
        expected_sql(name),
        folder,
        column_invariants,
        ordered=name in ORDERED_QUERIES,
    )
    for condition in column_invariants.values():
        assert result_df.agg(expr(condition)).first()[0], condition
    assert_scalable(physical_plan(result_df))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory, plans_of_writes):
    """Run the selected comparisons in a thread pool, since small queries leave most cores idle."""
    dataset_dirs = {
        "sample": data_dir / "sf0.01",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (dataset, name): pool.submit(compare, spark, name, dataset_dirs[dataset])
        for dataset, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_file_belongs_to_a_documented_query():
    assert {file.stem for file in SQL_FOLDER.glob("*.sql")} == set(
        QUERIES_WITH_EXPECTED_SQL
    )
    assert all(query.__doc__ for query in QUERIES.values())
