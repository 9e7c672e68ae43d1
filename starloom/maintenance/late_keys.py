"""Surrogate key corrections for late-arriving dimensions and late-arriving facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from starloom.functions.dates import cast_to_date
from starloom.model.star import CHANNELS_BY_ORIGIN
from starloom.model.table import Dimension, Table
from starloom.operators.joins import found_in, lookup, lookup_as_of
from starloom.operators.members import filter_by_origin
from starloom.operators.merge import update_from
from starloom.plans.writes import get_affected_partitions
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse


def append_with_known_keys(
    warehouse: Warehouse, fact: Table, df: DataFrame, dimension: Dimension
) -> int:
    """Append all rows, each with the surrogate key valid on its extract date, if one exists."""
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        versions = _read_dimension_versions(transaction, dimension).select(
            dimension.id, dimension.key, "effective_date"
        )
        keyed_df = lookup_as_of(
            df, versions, dimension.id, "extract_date", scratch, backdate_first=False
        )
        return transaction.append(fact, keyed_df)


def repair_keys(warehouse: Warehouse, fact: Table, dimension: Dimension) -> None:
    """Backfill null surrogate keys with the key of the dimension member's first version.

    Repaired rows are flagged `key_repaired` if the table has that column. Sales whose IDs come from
    another source system are unchanged. Only monthly partitions with repaired rows are rewritten.
    """
    is_key_missing = isnull(dimension.key) & isnotnull(dimension.id)
    if dimension.origin and "channel" in fact.columns:
        is_key_missing &= col("channel").isin(*CHANNELS_BY_ORIGIN[dimension.origin])
    with warehouse.transaction() as transaction:
        first_versions = (
            _read_dimension_versions(transaction, dimension)
            .filter("version = 1")
            .select(dimension.id, col(dimension.key).alias("first_key"))
        )
        repairable_df = found_in(
            transaction.read(fact).filter(is_key_missing), first_versions, dimension.id
        )
        partitions = get_affected_partitions(repairable_df, fact)
        if not partitions:
            return
        existing_df = transaction.read(fact, partitions)
        updates = {dimension.key: col("first_key")}
        if "key_repaired" in fact.columns:
            updates["key_repaired"] = lit(True)
        repaired_df = update_from(
            existing_df.filter(is_key_missing), first_versions, dimension.id, updates
        )
        transaction.overwrite(
            fact,
            existing_df.filter(~is_key_missing).unionByName(repaired_df),
            partitions,
        )


def restate_keys(warehouse: Warehouse, fact: Table, dimension: Dimension) -> None:
    """Reassign existing surrogate keys as of each fact's event date rather than its load date.

    This gives backfilled sales the dimension attributes that were valid at the time of sale. Only
    monthly partitions in which a key changes are rewritten.
    """
    key = dimension.key
    with warehouse.transaction() as transaction, ScratchSpace(
        transaction.spark
    ) as scratch:
        versions = _read_dimension_versions(transaction, dimension).withColumnRenamed(
            dimension.id, "member"
        )
        # Join on the existing key so facts with a null key or another source system are unchanged.
        facts_df = lookup(transaction.read(fact), versions.select(key, "member"), key)
        dated_df = facts_df.withColumn("day", cast_to_date(fact.dated_by))
        history = versions.select(
            "member", "effective_date", col(key).alias("key_then")
        )
        joined_df = lookup_as_of(dated_df, history, "member", "day", scratch)
        partitions = get_affected_partitions(
            joined_df.filter(col("key_then") != col(key)), fact
        )
        affected_df = joined_df.filter(col(fact.partition).isin(partitions))
        transaction.overwrite(
            fact, affected_df.withColumn(key, coalesce("key_then", key)), partitions
        )


def _read_dimension_versions(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    return filter_by_origin(warehouse.read(dimension.table), dimension)
