"""Data file statistics and small-file compaction."""

from collections.abc import Collection
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from starloom.functions.text import size_text
from starloom.maintenance.layout import compute_band_boundaries, in_z_order
from starloom.model.table import Table
from starloom.operators.constraints import require_none
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Partition, Warehouse

ROWS_PER_FILE = 1_000_000

# Range partition boundaries are sampled, so target this fraction of a file to leave headroom.
_RANGE_FILL = 0.8


def partition_sizes(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each partition's row count, file count and size without reading any data columns."""
    return (
        _list_data_files(warehouse, table)
        .groupBy(col("part").alias(table.partition or "partition"))
        .agg(
            F.sum("file_rows").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("size_bytes"),
        )
        .withColumn("size_text", size_text(col("size_bytes")))
    )


def compact(
    warehouse: Warehouse, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Compact a partitioned or unpartitioned table into files of at most `rows_per_file` rows.

    If the table has `looked_up_by` columns, partitions written since the last compaction are
    Z-ordered for data skipping. Otherwise, partitions with excess files are rewritten into the
    minimum number. The new files replace the old ones in one atomic commit, after row counts and
    checksums are verified. Returns the number of rows rewritten.
    """
    watermark_key = f"{table.name}.compacted"
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        modified_partitions = transaction.partitions(
            table, written_after=transaction.mark(watermark_key, 0)
        )
        unsorted_partitions = modified_partitions if table.looked_up_by else set()
        # Unsorted partitions are always rewritten, so only the others need file statistics.
        partitions_to_check = transaction.partitions(table) - unsorted_partitions
        files = scratch.save(_list_data_files(transaction, table, partitions_to_check))
        partition_stats = files.groupBy("part").agg(
            F.sum("file_rows"), F.max("file_rows"), count("*")
        )
        partitions_to_resize = {
            partition: row_count
            for partition, row_count, max_file_rows, file_count in partition_stats.collect()
            if max_file_rows > rows_per_file
            or (not table.looked_up_by and file_count > ceil(row_count / rows_per_file))
        }
        partitions_to_rewrite = unsorted_partitions | partitions_to_resize.keys()
        if not partitions_to_rewrite:
            return 0

        before, fingerprint = transaction.read(table, partitions_to_rewrite), None
        if table.looked_up_by:
            fingerprint, boundaries = _compute_fingerprint(
                before, compute_band_boundaries(table.looked_up_by)
            )
            num_ranges = ceil(fingerprint["rows"] / rows_per_file / _RANGE_FILL)
            compacted_df = in_z_order(before, table, num_ranges, boundaries)
            transaction.set_mark(watermark_key, transaction.commit.number)
        else:
            num_files = sum(
                ceil(row_count / rows_per_file)
                for row_count in partitions_to_resize.values()
            )
            compacted_df = _assign_output_files(
                before, table, files, rows_per_file, num_files
            )
        rows_written = transaction.overwrite(
            table,
            compacted_df,
            partitions_to_rewrite,
            arranged=True,
            rows_per_file=rows_per_file,
        )
        after = transaction.read(table, partitions_to_rewrite)
        mismatched_df = _find_mismatched_partitions(before, after, table, fingerprint)
        require_none(mismatched_df, f"compaction altered {table.name}")
        return rows_written


def _assign_output_files(
    rows: DataFrame, table: Table, files: DataFrame, rows_per_file: int, num_files: int
) -> DataFrame:
    """Assign each row to an output file and repartition accordingly.

    Cumulative file offsets number the rows of each partition, so output files are filled exactly.
    """
    file_window = Window.partitionBy("part").orderBy("file_path")
    file_offset = F.sum("file_rows").over(file_window) - col("file_rows")
    indexed_df = lookup(
        rows.select("*", "_metadata.file_path", "_metadata.row_index"),
        files.select("file_path", file_offset.alias("file_start")),
        "file_path",
    )
    output_file_id = expr(f"(file_start + row_index) div {rows_per_file}").alias(
        "new_file"
    )
    partition_cols = [table.partition] if table.partition else []
    return (
        indexed_df.select(*table.columns, output_file_id)
        .repartition(num_files, *partition_cols, "new_file")
        .sortWithinPartitions(
            *partition_cols, *(table.clustered_by or table.key), "new_file"
        )
    )


def _partition_column(table: Table) -> Column:
    """Return the partition column aliased as `part`, or null for an unpartitioned table."""
    return expr(f"{table.partition or 'int(NULL)'} AS part")


def _list_data_files(
    warehouse: Warehouse, table: Table, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """List each data file's partition (`part`), `file_path`, `file_size` and `file_rows`."""
    snapshot = warehouse.snapshot()
    partitions = snapshot.partitions(table) if partitions is None else partitions
    placeholder_exprs = ("'' AS file_path", "0L AS file_size")
    file_exprs = (
        ("_metadata.file_path", "_metadata.file_size")
        if partitions
        else placeholder_exprs
    )
    rows = snapshot.read(table, partitions).select(
        _partition_column(table), *map(expr, file_exprs)
    )
    return rows.groupBy(rows.columns).agg(count("*").alias("file_rows"))


def _with_row_hash(rows: DataFrame) -> DataFrame:
    """Add a row hash and its 32-bit halves. Summing the halves separately avoids decimal arithmetic."""
    return rows.withColumn("_digest", xxhash64(*rows.columns)).selectExpr(
        "*",
        "shiftright(_digest, 32) AS _high",
        "shiftright(shiftleft(_digest, 32), 32) AS _low",
    )


def _compute_fingerprint(rows: DataFrame, *also: Column) -> Row:
    """Compute the row count and checksum, followed by the aggregates in `also`, in a single pass."""
    totals = expr("struct(count(*) AS rows, sum(_high) AS high, sum(_low) AS low)")
    return _with_row_hash(rows).agg(totals, *also).first()


def _find_mismatched_partitions(
    before: DataFrame, after: DataFrame, table: Table, fingerprint: Row | None = None
) -> DataFrame:
    """Return the partitions whose row count or checksum differs between `before` and `after`.

    If the `fingerprint` of `before` is given and matches that of `after`, `before` is not rescanned.
    Row hashes include the partition column, so the fingerprint also detects rows that moved between
    partitions.
    """

    def to_signed_hashes(rows: DataFrame, sign: int) -> DataFrame:
        terms = (f"{sign} AS rows", f"{sign} * _high AS high", f"{sign} * _low AS low")
        return _with_row_hash(rows).select(_partition_column(table), *map(expr, terms))

    fingerprints_match = (
        fingerprint is not None and _compute_fingerprint(after)[0] == fingerprint
    )
    differences = (
        to_signed_hashes(before, -1)
        .unionByName(to_signed_hashes(after, 1))
        .groupBy("part")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "high", "low")))
        .filter("rows <> 0 OR high <> 0 OR low <> 0")
    )
    return differences.limit(0) if fingerprints_match else differences
