"""Upsert the daily inventory fact table by day, product and store."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from starloom.functions.dates import cast_to_date, year_month
from starloom.model.derived import (
    FACT_MOVEMENTS,
    REJECTED_INVENTORY,
    RESOLVED_INVENTORY,
)
from starloom.model.star import FACT_INVENTORY, STOCK_GRAIN, STOCK_QUANTITIES
from starloom.operators.joins import lookup
from starloom.operators.keys import KeyedRows, assign_keys
from starloom.operators.members import member_keys_from_warehouse
from starloom.operators.merge import merge_increments
from starloom.operators.stock import aggregate_daily_movements, on_order, resolve_stock
from starloom.plans.arrivals import filter_since_watermark, take_arrivals
from starloom.plans.integrity import verify_references
from starloom.plans.run import LoadRun
from starloom.plans.writes import upsert_table
from starloom.session import run_concurrently
from starloom.sources.rows import conform_to_schema, union_all
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Transaction, Warehouse

_TIERS = (FACT_INVENTORY, FACT_INVENTORY.archive)
_DAILY_TOTAL_COLUMNS = (*STOCK_GRAIN, *STOCK_QUANTITIES)
_WATERMARK_NAME = f"{FACT_INVENTORY.name}.inventory_transactions"


def get_new_movements(warehouse: Warehouse, movements: DataFrame) -> DataFrame:
    """Return the movements that the next `load_new_movements` call will treat as new."""
    return filter_since_watermark(warehouse, _WATERMARK_NAME, movements)


def load_new_movements(
    warehouse: Warehouse, movements: DataFrame, run: LoadRun, verify: bool = False
) -> int:
    """Run `load_inventory` for days with new movements and for all quarantined totals, regardless
    of age. `movements` must also include the earlier movements for the affected days.
    """
    with (
        warehouse.transaction() as transaction,
        ScratchSpace(transaction.spark) as scratch,
        take_arrivals(transaction, _WATERMARK_NAME, movements) as new_movements,
    ):
        is_first_load = not transaction.mark(_WATERMARK_NAME)
        totals = aggregate_daily_movements(new_movements)
        if not is_first_load:
            affected_keys, months = _save_with_months(
                totals.select(*STOCK_GRAIN), scratch
            )
            month_filter = col("year_month").isin(months) | isnull("year_month")
            dated_movements = conform_to_schema(movements, FACT_MOVEMENTS).filter(
                month_filter
            )
            dated_movements = dated_movements.withColumn(
                "full_date", cast_to_date("transaction_date")
            )
            quarantined = transaction.read(REJECTED_INVENTORY).select(
                *_DAILY_TOTAL_COLUMNS
            )
            retry_totals = _join_on_stock_grain(quarantined, affected_keys, "left_anti")
            totals = aggregate_daily_movements(
                _join_on_stock_grain(dated_movements, affected_keys)
            ).unionByName(retry_totals)
        return load_inventory(transaction, totals, run, verify)


def load_inventory(
    warehouse: Warehouse, totals: DataFrame, run: LoadRun, verify: bool = False
) -> int:
    """Resolve complete daily totals against current dimension versions and call `upsert_stock`."""
    with warehouse.transaction() as transaction:
        return upsert_stock(
            transaction, _resolve_totals(transaction, totals, run), run, verify
        )


def add_movements(warehouse: Warehouse, movements: DataFrame, run: LoadRun) -> None:
    """Add new movements to the stored daily totals. Not idempotent: callers must not replay them.

    Rejected totals keep accumulating in quarantine, and a daily total moves between the fact table
    and quarantine when its validation result changes. The result is thus independent of batching.
    """
    with (
        warehouse.transaction() as transaction,
        ScratchSpace(transaction.spark) as scratch,
    ):
        increments, months = _save_with_months(
            aggregate_daily_movements(movements), scratch
        )
        existing = _join_on_stock_grain(
            _read_stored_totals(transaction, months, months), increments
        )
        # Prefer the quarantined total, which already includes that day's fact table quantities.
        previous_totals = existing.groupBy(*STOCK_GRAIN).agg(
            *(min_by(column, "accepted").alias(column) for column in STOCK_QUANTITIES)
        )
        totals = merge_increments(previous_totals, increments, STOCK_GRAIN)
        upsert_stock(
            transaction,
            _resolve_totals(transaction, totals, run),
            run,
            withdraw_rejected=True,
        )


def upsert_stock(
    warehouse: Warehouse,
    stock: DataFrame,
    run: LoadRun,
    verify: bool = False,
    withdraw_rejected: bool = False,
) -> int:
    """Upsert stock rows with dimension keys and validation results; return the fact insert count.

    Existing rows with unchanged quantities keep their keys and their value at the old price. Only
    months with an accepted row are read, and only those with changes are rewritten. A rejected row
    leaves the matching fact unchanged, or deletes it if `withdraw_rejected` is set. An accepted row
    moves the matching quarantined row to the resolved table.
    """
    with (
        warehouse.transaction() as transaction,
        ScratchSpace(transaction.spark) as scratch,
    ):
        months = {"accepted": [], "offered": []}
        if transaction.has_rows(*_TIERS, REJECTED_INVENTORY):
            stock, months = scratch.save_measured(
                stock,
                accepted=expr("collect_set(if(accepted, year_month, NULL))"),
                offered=collect_set("year_month"),
            )
        existing = _read_stored_totals(
            transaction, months["accepted"], months["offered"]
        )
        changes = _compute_keyed_changes(transaction, stock, existing, run, scratch)
        if verify:
            verify_references(
                transaction, FACT_INVENTORY, changes.rows.filter("accepted")
            )

        def update_quarantine() -> None:
            updates = changes.rows.filter("NOT accepted")
            if transaction.has_rows(REJECTED_INVENTORY):
                quarantined = transaction.read(REJECTED_INVENTORY, months["accepted"])
                resolved = scratch.save(
                    _join_on_stock_grain(quarantined, stock.filter("accepted"))
                ).withColumns({"resolved_run": lit(run.number), "accepted": lit(True)})
                if not resolved.isEmpty():
                    transaction.append(RESOLVED_INVENTORY, resolved)
                    updates = updates.unionByName(resolved, allowMissingColumns=True)
            upsert_table(
                transaction, REJECTED_INVENTORY, updates, delete=col("accepted")
            )

        run_concurrently(
            transaction.spark,
            lambda: _update_facts(transaction, changes.rows, withdraw_rejected),
            update_quarantine,
        )
        return changes.numbered


def fill_on_order(warehouse: Warehouse, movements: DataFrame) -> None:
    """Recompute `quantity_on_order` in the live fact table from all movements.

    New fact rows default to 0. Only month partitions with a changed value are rewritten.
    """
    with (
        warehouse.transaction() as transaction,
        ScratchSpace(transaction.spark) as scratch,
    ):
        on_order_totals = on_order(movements).selectExpr(
            *STOCK_GRAIN, "quantity_on_order AS awaited"
        )
        updates = (
            lookup(
                transaction.read(FACT_INVENTORY), on_order_totals, STOCK_GRAIN, "inner"
            )
            .filter("quantity_on_order <> awaited")
            .withColumn("quantity_on_order", col("awaited"))
        )
        upsert_table(transaction, FACT_INVENTORY, scratch.save(updates))


def _resolve_totals(warehouse: Warehouse, totals: DataFrame, run: LoadRun) -> DataFrame:
    return resolve_stock(
        totals, member_keys_from_warehouse(warehouse, "unit_price"), run.calendar
    )


def _save_with_months(
    daily_rows: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, list[int]]:
    saved, metrics = scratch.save_measured(
        daily_rows, months=collect_set(year_month("full_date"))
    )
    return saved, metrics["months"]


def _join_on_stock_grain(
    rows: DataFrame, grain_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup(
        rows, grain_keys.select(*STOCK_GRAIN), STOCK_GRAIN, how, nulls_match=True
    )


def _read_stored_totals(
    warehouse: Warehouse, fact_months: Collection[int], rejected_months: Collection[int]
) -> DataFrame:
    """Read totals from the live, archive and quarantine tables, tagging facts with their `tier`."""
    facts = union_all(
        warehouse.read(tier, fact_months).withColumn("tier", lit(tier.name))
        for tier in _TIERS
    )
    fact_columns = (
        "inventory_key",
        "first_run",
        "quantity_on_order AS was_on_order",
        "tier",
    )
    quarantined = warehouse.read(REJECTED_INVENTORY, [*rejected_months, None])
    return facts.selectExpr(
        *_DAILY_TOTAL_COLUMNS, *fact_columns, "true AS accepted", "'' AS reasons"
    ).unionByName(
        quarantined.selectExpr(*_DAILY_TOTAL_COLUMNS, "false AS accepted", "reasons"),
        allowMissingColumns=True,
    )


def _compute_keyed_changes(
    warehouse: Warehouse,
    stock: DataFrame,
    existing: DataFrame,
    run: LoadRun,
    scratch: ScratchSpace,
) -> KeyedRows:
    """Find new or changed stock rows, assign surrogate keys and materialize the result."""
    compare_columns = (*STOCK_QUANTITIES, "reasons")
    previous = existing.withColumn("before", struct(*compare_columns)).drop(
        *compare_columns
    )
    on_order_column = (
        "quantity_on_order" if "quantity_on_order" in stock.columns else "was_on_order"
    )
    changed = (
        lookup(
            stock,
            previous,
            (*STOCK_GRAIN, "accepted"),
            nulls_match=True,
            hot_keys=False,
        )
        .filter(~struct(*compare_columns).eqNullSafe(col("before")))
        .withColumns(
            {"load_run": lit(run.number), "quantity_on_order": col(on_order_column)}
        )
        .fillna(
            {
                "first_run": run.number,
                "tier": FACT_INVENTORY.name,
                "quantity_on_order": 0,
            }
        )
    )
    return assign_keys(
        conform_to_schema(
            changed, FACT_INVENTORY, also=("tier", "accepted", "reasons")
        ),
        "inventory_key",
        STOCK_GRAIN,
        scratch,
        after=warehouse.last_key(FACT_INVENTORY),
        where=col("accepted") & isnull("inventory_key"),
    )


def _update_facts(
    transaction: Transaction, changes: DataFrame, withdraw_rejected: bool
) -> None:
    is_accepted = col("accepted")
    for tier in _TIERS:
        if tier == FACT_INVENTORY or transaction.has_rows(tier):
            applies_to_tier = when(is_accepted, col("tier") == tier.name).otherwise(
                withdraw_rejected
            )
            upsert_table(
                transaction,
                tier,
                changes.filter(applies_to_tier),
                ~is_accepted,
                arranged=True,
            )
