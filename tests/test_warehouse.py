import os
from contextlib import suppress
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.errors import ConcurrentCommitError, ConstraintError
from starloom.model.derived import get_quarantine_table
from starloom.model.table import TIME, ComputedDefault, Field, Table, text
from starloom.plans.writes import append_checked, replace_table, upsert_table
from starloom.session import map_concurrently
from starloom.sources.scratch import ScratchSpace, get_checkpoint_dir
from starloom.sources.warehouse import Warehouse
from tests.shop import create_df, values

NOTES = Table(
    "notes",
    (
        Field("id", "bigint", required=True),
        text("state", default="new"),
        Field("seen", TIME, default=ComputedDefault.RUN_CLOCK),
    ),
)
VISITS = Table(
    "visits",
    (Field("id", "bigint"), Field("day", "date"), Field("year_month", "int")),
    key=("id",),
    partition="year_month",
    dated_by="day",
)


def create_visits_df(spark, *rows):
    return create_df(spark, "id bigint, day date", rows)


def list_data_files(warehouse):
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_transaction_commits_multiple_tables_atomically(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, spark.range(2))
        transaction.append(VISITS, create_visits_df(spark, (1, date(2023, 1, 5))))
        assert transaction.read(NOTES).count() == 2
        assert not warehouse.has_rows(NOTES, VISITS)
    reader = Warehouse(spark, warehouse.root)
    assert (reader.read(NOTES).count(), reader.read(VISITS).count()) == (2, 1)


def test_failed_transaction_removes_only_its_own_files(spark, warehouse):
    replace_table(warehouse, NOTES, spark.range(2))
    files_before = list_data_files(warehouse)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.overwrite(NOTES, spark.range(5))
        transaction.set_mark("progress", 1)
        raise ZeroDivisionError
    assert list_data_files(warehouse) == files_before
    assert warehouse.read(NOTES).count() == 2
    assert warehouse.mark("progress") is None


def test_snapshot_is_isolated_from_table_overwrite(spark, warehouse):
    replace_table(warehouse, NOTES, spark.range(2))
    snapshot = warehouse.snapshot()
    replace_table(warehouse, NOTES, warehouse.read(NOTES).filter("id = 1"))
    assert (snapshot.read(NOTES).count(), warehouse.read(NOTES).count()) == (2, 1)


@pytest.mark.parametrize("table", [NOTES, VISITS], ids=["same table", "other table"])
def test_conflicting_commit_is_rejected_and_rolled_back(spark, warehouse, table):
    with pytest.raises(
        ConcurrentCommitError
    ), warehouse.transaction() as stale_transaction:
        stale_transaction.append(table, spark.range(5))
        replace_table(warehouse, NOTES, spark.range(2))
    assert (warehouse.read(NOTES).count(), warehouse.read(VISITS).count()) == (2, 0)
    assert warehouse.unused_folders() == []


def test_concurrent_commits_with_retries_lose_no_updates(spark, warehouse):
    def commit_with_retry(name):
        while not warehouse.mark(name):
            with suppress(
                ConcurrentCommitError
            ), warehouse.transaction() as transaction:
                transaction.set_mark(name, 1)

    map_concurrently(spark, commit_with_retry, "abcdefgh")
    assert sorted(warehouse.commit.marks) == list("abcdefgh")


def test_retained_snapshots_and_active_writes_are_not_listed_as_unused(
    spark, warehouse
):
    for row_count in (2, 3):
        replace_table(warehouse, NOTES, spark.range(row_count))
    [replaced_dir], retention = warehouse.unused_folders(), timedelta(days=1)
    assert (
        warehouse.unused_folders(retention) == warehouse.unused_commits(retention) == []
    )

    commit_files = sorted(Path(warehouse.root, "_commits").glob("*.json"))
    for file in commit_files:
        os.utime(file, (1000, 1000))
    with warehouse.transaction() as active_transaction:
        active_transaction.overwrite(NOTES, spark.range(4))
        assert (
            warehouse.unused_folders()
            == warehouse.unused_folders(retention)
            == [replaced_dir]
        )
    assert warehouse.unused_folders(retention) == [replaced_dir]
    assert warehouse.unused_commits(retention) == [str(commit_files[0])]


def test_empty_append_does_not_create_commit(spark, warehouse):
    replace_table(warehouse, NOTES, spark.range(2))
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, spark.range(0))
    assert warehouse.commit.number == 1
    assert warehouse.unused_folders() == []


def test_null_in_required_column_is_rejected(spark, warehouse):
    with pytest.raises(ConstraintError, match="requires a value in id"):
        replace_table(warehouse, NOTES, create_df(spark, "id bigint", [(1,), (None,)]))
    assert not warehouse.has_rows(NOTES)


def test_created_table_has_declared_schema_and_rejects_mismatch(warehouse):
    with warehouse.transaction() as transaction:
        transaction.create(NOTES)
    assert warehouse.read(NOTES).dtypes == [
        (field.name, field.type) for field in NOTES.fields
    ]
    with pytest.raises(ConstraintError, match="other columns"):
        warehouse.read(NOTES.derive("notes", text("extra")))


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, warehouse):
    run_timestamp = datetime(2023, 3, 12, 2, 30)
    append_checked(warehouse, NOTES, spark.range(1), run_timestamp)
    nulls_df = create_df(spark, "state string, id int", [(None, 1), ("x", None)])
    append_checked(warehouse, NOTES, nulls_df, run_timestamp)
    assert values(warehouse.read(NOTES)) == [
        (0, "new", str(run_timestamp)),
        (1, None, str(run_timestamp)),
    ]
    assert values(warehouse.read(get_quarantine_table(NOTES)), "state", "reasons") == [
        ("x", "id")
    ]


def test_rows_are_partitioned_by_month_with_null_partition_for_missing_dates(
    spark, warehouse
):
    replace_table(
        warehouse, VISITS, create_visits_df(spark, (1, date(2023, 1, 5)), (2, None))
    )
    assert warehouse.partitions(VISITS) == {202301, None}
    assert values(warehouse.read(VISITS, [None])) == [(2, None, None)]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    replace_table(
        warehouse,
        VISITS,
        create_visits_df(spark, (1, date(2023, 1, 5)), (2, date(2023, 2, 5))),
    )
    january_files = warehouse.read(VISITS, [202301]).inputFiles()
    upsert_table(
        warehouse,
        VISITS,
        create_df(spark, VISITS.schema, [(2, date(2023, 2, 9), 202302)]),
    )
    assert values(warehouse.read(VISITS), "day") == [("2023-01-05",), ("2023-02-09",)]
    assert warehouse.read(VISITS, [202301]).inputFiles() == january_files
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "year_month=202302"
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file_path = scratch.save(spark.range(1)).inputFiles()[0].removeprefix("file://")
        assert get_checkpoint_dir(spark).removeprefix("file:") in file_path
        assert Path(file_path).exists()
    assert not Path(file_path).exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
