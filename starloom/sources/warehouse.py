"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a small commit file then lists the folders of each table:

    <root>/_commits/000000000007.json
    <root>/fact_sales/write_id=w7_1f0.../year_month=202401/part-....parquet

Data files are immutable, so a job can read the table it is overwriting, and a failed job leaves
readers on the last committed state. Only one writer is supported; concurrent commits are rejected.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starloom.errors import ConcurrentCommitError, ConstraintError
from starloom.model.table import ARCHIVE_SUFFIX, Field, Table
from starloom.sources.commits import Commit, StoredTable
from starloom.sources.files import COMPACT_PARQUET_OPTIONS, Folder, RemovableFolder
from starloom.sources.rows import conform_to_schema, create_empty_df
from starloom.sources.scratch import ScratchSpace

Partition = int | bool | None

_WRITE_PREFIX = "write_id=w"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Called with a snapshot of the commit and the names of the tables it changed.
CommitListener = Callable[["Warehouse", set[str]], None]

# Maps session -> listener name -> (warehouse root, listener).
_commit_listeners: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, CommitListener]]
] = WeakKeyDictionary()


class Warehouse:
    """Read access to the latest committed state. Use `transaction` to make changes."""

    def __init__(
        self, spark: SparkSession, root: str, pinned_commit: Commit | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._log = Folder(spark, f"{self.root}/_commits")
        self._pinned = pinned_commit

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, application-scoped warehouse in the shared checkpoint folder."""
        return cls(spark, ScratchSpace(spark).new_path())

    @property
    def commit(self) -> Commit:
        return self._pinned or Commit.latest(self._log)

    def snapshot(self) -> Warehouse:
        """Return a reader pinned to the current commit and isolated from later commits."""
        return Warehouse(self.spark, self.root, self.commit)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit, or roll them back if it raises."""
        base_commit = self.commit
        transaction = Transaction(self.spark, self.root, base_commit.successor())
        try:
            yield transaction
        except Exception:
            transaction.discard_writes(keeping=base_commit)
            raise
        new_commit = transaction.commit
        changed_tables = new_commit.changed_tables(base_commit)
        if changed_tables or new_commit.marks != base_commit.marks:
            try:
                new_commit.publish(self._log)
            except ConcurrentCommitError:
                transaction.discard_writes(keeping=base_commit)
                raise
        transaction.discard_writes(keeping=new_commit)
        for session, listeners in _commit_listeners.copy().items():
            for root, listener in list(listeners.values()):
                if changed_tables and root == self.root:
                    listener(Warehouse(session, root, new_commit), changed_tables)

    def follow(
        self, name: str, listener: CommitListener, initial_tables: set[str]
    ) -> None:
        """Register `listener` for this application's commits, replacing the session's listener of
        that name. It is first called with the latest commit, its tables and `initial_tables`.
        """
        _commit_listeners.setdefault(self.spark, {})[name] = (self.root, listener)
        snapshot = Warehouse(self.spark, self.root).snapshot()
        listener(snapshot, initial_tables | snapshot.commit.tables.keys())

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. A table that was never written reads as empty."""
        return self._scan(table.name, self._stored(table), partitions)

    def read_all(
        self, table_names: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read all stored tables, or only those in `table_names`, as of a single commit."""
        return {
            name: self._scan(name, metadata)
            for name, metadata in self.commit.tables.items()
            if table_names is None or name in table_names
        }

    def read_with_archive(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like `read`, but return both the live and the archived rows of a fact table."""
        snapshot = self.snapshot()
        return snapshot.read(table, partitions).union(
            snapshot.read(table.archive, partitions)
        )

    def has_rows(self, *tables: Table) -> bool:
        return any(self._stored(table).folders for table in tables)

    def partitions(self, table: Table, written_after: int = 0) -> set[Partition]:
        """Return non-empty partitions, optionally only those written after a commit number."""
        folders = self._stored(table).folders
        return {
            _parse_partition_value(folder)
            for folder in folders
            if _parse_commit_number(folder) > written_after
        }

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key ever stored (0 if none) without scanning the table."""
        return self._stored(table).last_key

    def mark(self, name: str, default: int | str | None = None) -> int | str | None:
        return self.commit.marks.get(name, default)

    def unused_folders(self, min_age: timedelta = timedelta()) -> list[str]:
        """List data folders unreferenced for at least `min_age`, which a retention job can delete.

        They hold overwritten rows or orphaned writes from failed jobs. Folders of a writer that
        can still commit are never listed.
        """
        commit = Commit.latest(self._log, min_age)
        referenced_paths = _get_referenced_paths(commit)
        root = Folder(self.spark, self.root)
        unused_writes = [
            path
            for path in root.matching(f"*/{_WRITE_PREFIX}*")
            if path not in referenced_paths
        ]
        unused_partitions = [
            path
            for path in root.matching(f"*/{_WRITE_PREFIX}*/*=*")
            if path not in referenced_paths
            and path.rpartition("/")[0] in referenced_paths
        ]
        deletable = [
            path
            for path in unused_writes + unused_partitions
            if _parse_commit_number(path) <= commit.number
        ]
        return [f"{self.root}/{path}" for path in sorted(deletable)]

    def unused_commits(self, min_age: timedelta) -> list[str]:
        """List the commit files that were superseded at least `min_age` ago."""
        oldest_retained = self._log.last_matching("*.json", min_age) or ""
        names = self._log.matching("*.json")
        return [f"{self._log.path}/{name}" for name in names if name < oldest_retained]

    def _scan(
        self,
        name: str,
        metadata: StoredTable,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        base_path = f"{self.root}/{_get_table_folder(name)}"
        table = Table(name, tuple(Field(*column) for column in metadata.types.items()))
        paths = [
            f"{base_path}/{folder}"
            for folder in metadata.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, table)
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        return reader.parquet(*paths).selectExpr(*table.columns)

    def _stored(self, table: Table) -> StoredTable:
        declared_columns = [field.declaration for field in table.fields]
        metadata = self.commit.tables.get(table.name, StoredTable(declared_columns))
        if metadata.columns != declared_columns:
            raise ConstraintError(
                f"{table.name} is stored with other columns: {metadata.columns}"
            )
        return metadata


class Transaction(Warehouse):
    """A writable view of a warehouse that reads its own uncommitted changes.

    Threads may write different tables concurrently. Write methods return the written row count.
    """

    def __init__(self, spark: SparkSession, root: str, pending_commit: Commit):
        super().__init__(spark, root, pending_commit)
        self._written: list[tuple[str, RemovableFolder]] = []

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Join the open transaction, so that a caller can commit several jobs atomically."""
        yield self

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas. Existing tables are left unchanged."""
        for table in tables:
            self.commit.tables[table.name] = self._stored(table)

    def truncate(self, *tables: Table) -> None:
        """Truncate tables and clear their progress markers, named `<table>.<anything>`."""
        for table in tables:
            self.commit.tables[table.name] = replace(self._stored(table), folders=[])
            for mark_name in list(self.commit.marks):
                if mark_name.startswith(f"{table.name}."):
                    del self.commit.marks[mark_name]

    def set_mark(self, name: str, value: int | str) -> None:
        self.commit.marks[name] = value

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> int:
        """Append rows to a table."""
        return self.overwrite(table, df, partitions=(), arranged=arranged)

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        arranged: bool = False,
        rows_per_file: int = 0,
    ) -> int:
        """Write `df`, matching columns by name. A null in a required column raises ConstraintError.

        Args:
            partitions: partitions to overwrite (default: all). Rows for any others are appended.
            arranged: skip the shuffle, because each task already holds only a few partitions.
            rows_per_file: maximum number of rows per file; 0 uses the session setting.
        """
        metadata = self._stored(table)
        if table.partition_from:
            df = df.withColumn(table.partition, expr(table.partition_from))
        df = conform_to_schema(df, table)
        table_folder = _get_table_folder(table.name)
        prefix = f"{_WRITE_PREFIX}{self.commit.number}_"
        write_folder = RemovableFolder(
            self.spark, f"{self.root}/{table_folder}", prefix
        )
        self._written.append((f"{table_folder}/{write_folder.name}", write_folder))
        row_count, max_key = _write(
            df if arranged else _repartition_for_write(df, table),
            table,
            write_folder.path,
            rows_per_file,
        )
        if table.partition:
            folders = [
                f"{write_folder.name}/{name}"
                for name in write_folder.matching(f"{table.partition}=*")
            ]
        else:
            folders = [write_folder.name] if row_count else []
        if partitions is not None:
            folders = [
                f
                for f in metadata.folders
                if _parse_partition_value(f) not in partitions
            ] + folders
        self.commit.tables[table.name] = replace(
            metadata, folders=folders, last_key=max(metadata.last_key, max_key)
        )
        return row_count

    def archive(self, table: Table, partitions: Collection[Partition]) -> None:
        """Archive whole partitions. This only updates metadata; no file is copied or moved."""
        live = self._stored(table)
        archive = self._stored(table.archive)
        archived_folders = [
            folder
            for folder in live.folders
            if _parse_partition_value(folder) in partitions
        ]
        retained_folders = [
            folder
            for folder in live.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self.commit.tables[table.name] = replace(live, folders=retained_folders)
        self.commit.tables[table.archive.name] = replace(
            archive, folders=archive.folders + archived_folders
        )

    def discard_writes(self, keeping: Commit) -> None:
        """Delete the folders this transaction wrote, except those referenced by `keeping`."""
        referenced_paths = _get_referenced_paths(keeping)
        for path, folder in self._written:
            if path not in referenced_paths:
                folder.remove()


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition by the partition column, splitting large partitions across tasks."""
    if table.clustered_by:
        sort_columns = [table.partition, *table.clustered_by]
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return df.hint("rebalance", table.partition) if table.partition else df


def _write(
    df: DataFrame, table: Table, path: str, rows_per_file: int
) -> tuple[int, int]:
    """Write `df` and null-check required columns in one pass. Return the row count and max key."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        expr("count(1) AS _rows"),
        expr(f"coalesce(max({table.generated_key or 0}), 0) AS _last_key"),
        *(expr(f"count({column}) AS {column}") for column in table.required),
    )
    writer = observed_df.write.mode("append")
    if table.dense:
        writer = writer.options(**COMPACT_PARQUET_OPTIONS)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path, partitionBy=table.partition)
    metrics = observation.get
    columns_with_nulls = [
        column for column in table.required if metrics[column] < metrics["_rows"]
    ]
    if columns_with_nulls:
        raise ConstraintError(
            f"{table.name} requires a value in {', '.join(columns_with_nulls)}"
        )
    return metrics["_rows"], metrics["_last_key"]


def _get_table_folder(table_name: str) -> str:
    """Return the folder name shared by a table and its archive."""
    return table_name.removesuffix(ARCHIVE_SUFFIX)


def _parse_commit_number(path: str) -> int:
    """Extract the commit number from a data folder path."""
    return int(path.partition(_WRITE_PREFIX)[2].partition("_")[0])


def _parse_partition_value(folder: str) -> Partition:
    _, separator, partition_folder = folder.partition("/")
    value = partition_folder.partition("=")[2]
    return json.loads(value) if separator and value != _NULL_PARTITION else None


def _get_referenced_paths(commit: Commit) -> set[str]:
    """Return a commit's data folders and their parent write folders, relative to the root."""
    return {
        f"{_get_table_folder(name)}/{path}"
        for name, table in commit.tables.items()
        for folder in table.folders
        for path in (folder, folder.partition("/")[0])
    }
