"""Populate the star schema from dimension versions and facts prebuilt by an upstream system."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lit, row_number, when

from starloom.functions.dates import INITIAL_WATERMARK, END_OF_TIME
from starloom.functions.rules import build_null_checks, verdict
from starloom.model.derived import get_quarantine_table
from starloom.model.star import PRODUCT, STAR_TABLES, STORE
from starloom.model.table import Dimension
from starloom.operators.constraints import find_duplicate_keys, require_none
from starloom.operators.joins import lookup, lookup_as_of
from starloom.operators.keys import assign_keys
from starloom.operators.members import filter_by_origin
from starloom.operators.merge import upsert
from starloom.operators.stock import validate_stock
from starloom.plans.dimensions import load_calendar
from starloom.plans.integrity import verify_dimension_keys
from starloom.plans.inventory import upsert_stock
from starloom.plans.run import LoadRun
from starloom.plans.sales import load_till_sales
from starloom.plans.writes import quarantine
from starloom.sources.rows import conform_to_schema
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Transaction, Warehouse


def run_prebuilt_load(
    warehouse: Warehouse,
    run_day: date,
    dimensions: Mapping[Dimension, DataFrame],
    stock_levels: DataFrame | None = None,
    sales: DataFrame | None = None,
    **settings,
) -> LoadRun:
    """Load prebuilt rows in one transaction, adding only surrogate keys. A rerun inserts no rows.

    Args:
        dimensions: all versions of the affected entities, with columns matched by name. A missing
            `effective_date` or `expiry_date` leaves that end of the validity period unbounded.
        stock_levels: inventory rows with their quantities and `stock_value`. Each gets the keys of
            the dimension versions valid on its date, or is rejected if there are none.
        sales: rows in the POS sales schema, which get the keys of the current dimension versions.
        settings: the `calendar` option for `LoadRun`.
    """
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        run = LoadRun.start(transaction, run_day, **settings)
        transaction.create(*STAR_TABLES.values())
        load_calendar(transaction, run.calendar)
        for dimension, versions in dimensions.items():
            _upsert_versions(transaction, dimension, versions, scratch)
            verify_dimension_keys(transaction, [dimension])
        if stock_levels is not None:
            for dimension in (PRODUCT, STORE):
                stock_levels = _lookup_key_as_of(
                    transaction, stock_levels, dimension, scratch
                )
            upsert_stock(transaction, validate_stock(stock_levels, run.calendar), run)
        if sales is not None:
            load_till_sales(transaction, sales, run)
    return run


def _upsert_versions(
    transaction: Transaction,
    dimension: Dimension,
    versions: DataFrame,
    scratch: ScratchSpace,
) -> None:
    """Upsert versions by natural key and `effective_date`, preserving existing surrogate keys."""
    table = dimension.table
    key = dimension.key
    merge_key = [dimension.id, "effective_date"]
    effective_date = coalesce("effective_date", lit(INITIAL_WATERMARK))
    expiry_date = coalesce("expiry_date", lit(END_OF_TIME))
    validity_columns = {
        "effective_date": effective_date,
        "expiry_date": expiry_date,
        "is_current": expiry_date == lit(END_OF_TIME),
        "extract_date": coalesce("extract_date", effective_date),
    }
    incoming = conform_to_schema(
        versions.withColumn("origin", lit(dimension.origin)), table
    )
    required_columns = [
        column for column in table.required if column not in (key, "version")
    ]
    dated_versions = incoming.withColumns(validity_columns)
    validated = scratch.save(
        dated_versions.withColumns(verdict(build_null_checks(required_columns)))
    )
    quarantine(
        transaction, get_quarantine_table(table), validated.filter("NOT accepted")
    )

    accepted = validated.filter("accepted").drop(key)
    require_none(
        find_duplicate_keys(accepted, merge_key),
        f"versions of {table.name} start together",
    )
    version_number = row_number().over(
        Window.partitionBy(dimension.id).orderBy("effective_date")
    )
    existing = transaction.read(table)
    existing_keys = filter_by_origin(existing, dimension).select(*merge_key, key)
    rows = lookup(
        accepted.withColumn("version", version_number),
        existing_keys,
        merge_key,
        hot_keys=False,
    )
    keyed_rows = assign_keys(
        rows, key, merge_key, scratch, transaction.last_key(table), isnull(key)
    )
    transaction.overwrite(
        table, upsert(existing, keyed_rows.rows, [key]), arranged=True
    )


def _lookup_key_as_of(
    warehouse: Warehouse, rows: DataFrame, dimension: Dimension, scratch: ScratchSpace
) -> DataFrame:
    columns = (dimension.id, dimension.key, "effective_date", "expiry_date")
    versions = warehouse.read(dimension.table).select(*columns)
    joined = lookup_as_of(
        rows, versions, dimension.id, "full_date", scratch, backdate_first=False
    )
    valid_key = when(col("full_date") <= col("expiry_date"), col(dimension.key))
    return joined.withColumn(dimension.key, valid_key).drop(
        "effective_date", "expiry_date"
    )
