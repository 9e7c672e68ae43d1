"""Load the date dimension and the SCD Type 2 dimensions.

Each dimension load processes multiple dimensions concurrently, commits them in one transaction,
and returns the number of new versions inserted.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, isnull, lit

from starloom.errors import LoadOrderError
from starloom.functions.dates import Period
from starloom.model.derived import get_quarantine_table
from starloom.model.source import SOURCE_TABLES
from starloom.model.star import CURRENT_PARTITIONS, DIM_DATE, EMPLOYEE
from starloom.model.table import Dimension, Table
from starloom.operators.calendar import build_calendar, mark_holidays
from starloom.operators.history import link_to_employees, compute_scd2_changes
from starloom.operators.joins import found_in, lookup, anti_join
from starloom.operators.keys import KeyedRows, assign_keys
from starloom.operators.members import (
    VALIDATED_DIMENSIONS,
    get_latest_state,
    get_valid_dimension_rows,
    filter_by_origin,
    validate_dimension_rows,
    members_from_warehouse,
)
from starloom.operators.merge import upsert
from starloom.plans.arrivals import filter_since_watermark
from starloom.plans.integrity import verify_references
from starloom.plans.run import LoadRun
from starloom.plans.writes import quarantine
from starloom.session import map_concurrently, run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Transaction, Warehouse

# The maximum of each column is committed with the dimension so the next load can avoid a scan.
_WATERMARK_COLUMNS = ("effective_date", "extract_date")


def load_calendar(warehouse: Warehouse, period: Period) -> int:
    """Append the dates in `period` that are missing from the date dimension."""
    with warehouse.transaction() as transaction:
        days = build_calendar(transaction.spark, period)
        new_days = lookup(days, transaction.read(DIM_DATE), "date_key", "left_anti")
        return transaction.append(DIM_DATE, new_days)


def load_holidays(warehouse: Warehouse, holidays: DataFrame) -> None:
    """Flag the dates listed in `holidays.full_date` as holidays in the date dimension."""
    with warehouse.transaction() as transaction:
        transaction.overwrite(
            DIM_DATE, mark_holidays(transaction.read(DIM_DATE), holidays)
        )


def load_dimensions(
    warehouse: Warehouse,
    extracts: Extracts,
    dimensions: Sequence[Dimension],
    run: LoadRun,
) -> int:
    """Extend the date dimension and merge the run date's snapshots ahead of the fact loads."""
    with warehouse.transaction() as transaction:
        new_version_count, _ = run_concurrently(
            transaction.spark,
            partial(load_snapshots, transaction, extracts, dimensions, run.day),
            partial(load_calendar, transaction, run.calendar),
        )
    return new_version_count


def load_snapshots(
    warehouse: Warehouse, extracts: Extracts, dimensions: Sequence[Dimension], day: date
) -> int:
    """Merge the latest pending row for each entity, using `day` as the load date."""
    pending = {
        dim.source: _get_pending_or_recoverable_rows(warehouse, extracts, dim)
        for dim in dimensions
    }
    extracts = extracts.with_frames(**pending)
    snapshots = {
        dimension: get_latest_state(extracts, dimension) for dimension in dimensions
    }
    return _merge_and_quarantine(warehouse, extracts, snapshots, lit(day))


def load_extracts(
    warehouse: Warehouse,
    extracts: Extracts,
    dimensions: Sequence[Dimension],
    load_day: Column | None = None,
) -> int:
    """Merge any number of extracts in one pass, as if they were loaded one by one, oldest first.

    `load_day` derives each row's load date from its `extract_date` and defaults to that column.
    """
    valid_rows = {
        dimension: get_valid_dimension_rows(extracts, dimension)
        for dimension in dimensions
    }
    load_day = col("extract_date") if load_day is None else load_day
    return _merge_and_quarantine(warehouse, extracts, valid_rows, load_day)


def load_extracts_incrementally(
    warehouse: Warehouse,
    extracts: Extracts,
    dimensions: Sequence[Dimension],
    load_day: Column | None = None,
) -> int:
    """Run `load_extracts` on the extracts dated on or after each dimension's watermark."""
    pending = {
        dim.source: _get_pending_extracts(warehouse, extracts, dim)
        for dim in dimensions
    }
    return load_extracts(
        warehouse, extracts.with_frames(**pending), dimensions, load_day
    )


def merge_dimensions(
    warehouse: Warehouse, observed: Mapping[Dimension, DataFrame], load_day: Column
) -> int:
    """Merge source rows (natural key, attributes and `extract_date`) into their dimensions.

    Each dimension must target a different table. Previously expired versions are never rewritten.
    Raises LoadOrderError if a load date precedes the latest stored one.
    """
    if len({dimension.table for dimension in observed}) < len(observed):
        raise ValueError(
            "dimensions that share a table must be merged one after the other"
        )
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        transaction.create(*(dimension.table for dimension in observed))
        compute_changes = partial(
            _compute_keyed_changes, transaction, scratch, load_day
        )
        results = map_concurrently(
            transaction.spark, compute_changes, observed.keys(), observed.values()
        )
        changes = {
            dimension: keyed_rows
            for dimension, keyed_rows in zip(observed, results, strict=True)
            if keyed_rows.numbered or keyed_rows.skipped
        }

        employees = transaction.read(EMPLOYEE.table)
        if EMPLOYEE in changes:
            employees = upsert(employees, changes[EMPLOYEE].rows, [EMPLOYEE.key])
        write_changes = partial(_write_changes, transaction, employees)
        map_concurrently(
            transaction.spark, write_changes, changes.keys(), changes.values()
        )
        linked_tables = [dimension.table for dimension in changes if dimension.link]
        map_concurrently(
            transaction.spark, partial(verify_references, transaction), linked_tables
        )
        return sum(keyed_rows.numbered for keyed_rows in results)


def _get_pending_extracts(
    warehouse: Warehouse, extracts: Extracts, dimension: Dimension
) -> DataFrame:
    """Return the extracts dated on or after the last one that changed the dimension."""
    return filter_since_watermark(
        warehouse,
        _watermark_name(dimension, "extract_date"),
        extracts[dimension.source],
    )


def _get_pending_or_recoverable_rows(
    warehouse: Warehouse, extracts: Extracts, dimension: Dimension
) -> DataFrame:
    """Return pending rows plus the history of entities with a quarantined row that is now valid."""
    source = dimension.source
    pending = _get_pending_extracts(warehouse, extracts, dimension)
    if not warehouse.has_rows(_get_quarantine_table(dimension)):
        return pending
    quarantined = extracts.with_frames(
        **{source: warehouse.read(_get_quarantine_table(dimension))}
    )
    recoverable = get_valid_dimension_rows(quarantined, dimension)
    if recoverable.isEmpty():
        return pending
    # Replaying a quarantined row without its entity's later rows is only safe for new entities.
    unmatched = anti_join(
        quarantined[source], members_from_warehouse(warehouse)(dimension), dimension.id
    )
    return pending.unionByName(
        found_in(extracts[source].unionByName(unmatched), recoverable, dimension.id)
    )


def _get_quarantine_table(dimension: Dimension) -> Table:
    return get_quarantine_table(SOURCE_TABLES[dimension.source])


def _compute_keyed_changes(
    warehouse: Warehouse,
    scratch: ScratchSpace,
    load_day: Column,
    dimension: Dimension,
    rows: DataFrame,
) -> KeyedRows:
    observed = rows.withColumns(
        {"effective_date": load_day, "origin": lit(dimension.origin)}
    )
    watermark = warehouse.mark(_watermark_name(dimension, "effective_date"))
    if (
        watermark
        and not observed.filter(f"effective_date < DATE '{watermark}'").isEmpty()
    ):
        raise LoadOrderError(
            f"{dimension.table.name} already has versions from {watermark}"
        )
    current_versions = filter_by_origin(
        warehouse.read(dimension.table, CURRENT_PARTITIONS), dimension
    )
    watermark_aggs = {
        column: expr(f"string(max({column}))") for column in _WATERMARK_COLUMNS
    }
    return assign_keys(
        compute_scd2_changes(current_versions, observed, dimension),
        dimension.key,
        [dimension.id, "version"],
        scratch,
        after=warehouse.last_key(dimension.table),
        where=isnull(dimension.key),
        measure=watermark_aggs | {"ranges": collect_set("key_range")},
    )


def _write_changes(
    transaction: Transaction,
    employees: DataFrame,
    dimension: Dimension,
    changes: KeyedRows,
) -> None:
    """Overwrite the affected key-range partitions and append new and expired versions."""
    table = dimension.table
    rows = changes.rows
    affected_ranges = changes.measured["ranges"]
    current_versions = transaction.read(table, affected_ranges)
    unchanged = lookup(
        current_versions, rows, dimension.key, "left_anti", hot_keys=False
    )
    if dimension.link:
        rows = link_to_employees(rows, employees, dimension.link)
    merged = unchanged.unionByName(rows.drop("observed"))
    transaction.overwrite(table, merged, affected_ranges, arranged=True)
    for column in _WATERMARK_COLUMNS:
        transaction.set_mark(
            _watermark_name(dimension, column), changes.measured[column]
        )


def _merge_and_quarantine(
    warehouse: Warehouse,
    extracts: Extracts,
    observed: Mapping[Dimension, DataFrame],
    load_day: Column,
) -> int:
    with warehouse.transaction() as transaction:

        def quarantine_rejected_rows(dimension: Dimension) -> int:
            rejected = validate_dimension_rows(extracts, dimension).filter(
                "NOT accepted"
            )
            return quarantine(transaction, _get_quarantine_table(dimension), rejected)

        new_version_count, *_ = run_concurrently(
            transaction.spark,
            partial(merge_dimensions, transaction, observed, load_day),
            *(
                partial(quarantine_rejected_rows, dimension)
                for dimension in observed
                if dimension in VALIDATED_DIMENSIONS
            ),
        )
    return new_version_count


def _watermark_name(dimension: Dimension, column: str) -> str:
    return f"{dimension.table.name}.{dimension.source}.{column}"
