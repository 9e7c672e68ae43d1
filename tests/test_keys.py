import pytest
from pyspark.sql.functions import col, isnull

from starloom.operators.keys import assign_keys
from starloom.sources.rows import with_file_position
from tests.shop import create_df, values


@pytest.fixture
def many_ranges(spark):
    """Return a session with adaptive coalescing of shuffle partitions disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_follow_sort_order_regardless_of_partitioning(
    many_ranges, scratch, partitions
):
    many_ranges.conf.set("spark.sql.shuffle.partitions", partitions)
    pairs = [(order, line) for order in (-(2**60), 0, 5, 2**60) for line in range(40)]
    df = create_df(many_ranges, "a bigint, b int", reversed(pairs)).repartition(
        partitions + 2
    )
    result = assign_keys(df, "key", ["a", "b"], scratch, after=2**40)
    assert values(result.rows) == [
        (*pair, 2**40 + n) for n, pair in enumerate(pairs, start=1)
    ]


def test_skipped_rows_keep_existing_keys_without_sequence_gaps(many_ranges, scratch):
    df = many_ranges.range(300).selectExpr("id", "if(id % 3 = 0, -id, NULL) AS key")
    result = assign_keys(df, "key", ["id"], scratch, where=isnull("key"))
    assert (result.numbered, result.skipped) == (200, 100)
    assert values(result.rows) == [(n, n - n // 3 if n % 3 else -n) for n in range(300)]


def test_assign_keys_handles_string_and_null_sort_values(spark, scratch):
    df = create_df(
        spark, "code string, wanted boolean", [("b", True), (None, True), ("a", None)]
    )
    keyed_df = assign_keys(df, "key", ["code"], scratch, where=col("wanted")).rows
    assert values(keyed_df, "code", "key") == [(None, 1), ("a", None), ("b", 2)]


def test_duplicate_rows_are_distributed_across_range_partitions(many_ranges, scratch):
    path = scratch.new_path()
    many_ranges.range(8000).selectExpr("1 AS same").write.parquet(path)
    duplicates = with_file_position(
        many_ranges.read.parquet(path).filter("same = 1").select("same")
    )
    keyed_df = assign_keys(duplicates, "key", ["same", "file_position"], scratch).rows
    assert values(keyed_df, "key") == [(n,) for n in range(1, 8001)]
    assert len(keyed_df.inputFiles()) == 8


def test_assign_keys_handles_empty_input(spark, scratch):
    result = assign_keys(spark.range(0), "key", ["id"], scratch)
    assert (result.numbered, result.rows.count(), result.rows.columns) == (
        0,
        0,
        ["id", "key"],
    )
