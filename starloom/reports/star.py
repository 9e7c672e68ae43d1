"""Read the star schema from a warehouse, or resolve it from source extracts on the fly."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, first, isnotnull, struct

from starloom.functions.dates import ORDER_CALENDAR, POS_CALENDAR, Period, year_month
from starloom.functions.rules import all_of
from starloom.model.star import DIM_DATE, FACT_INVENTORY, FACT_SALES, PRODUCT, STORE
from starloom.model.table import Dimension
from starloom.operators.calendar import build_calendar
from starloom.operators.joins import lookup
from starloom.operators.members import MemberProvider, members_from_extracts
from starloom.operators.sales import resolve_orders, resolve_till, sales_aggregates
from starloom.operators.stock import aggregate_daily_movements, resolve_stock
from starloom.sources.extracts import Extracts
from starloom.sources.warehouse import Warehouse

# Maps each sales channel to its resolver, source tables and default calendar period.
_CHANNELS = {
    "order": (resolve_orders, ("store_orders", "order_details"), ORDER_CALENDAR),
    "till": (resolve_till, ("till_sales",), POS_CALENDAR),
}

# Report label columns per dimension, as expressions over the struct named after its role.
Labels = Mapping[Dimension, Sequence[Column]]


class StarSchema(Protocol):
    """Facts joined to dimensions, with selected attributes in one struct per dimension role.

    All joins are inner, so facts with a null key for any requested dimension are dropped.
    """

    def sales(self, *dimensions: Dimension) -> DataFrame:
        """Return sales facts joined to the given dimensions."""

    def sales_per(self, dimension: Dimension, *group_by: Column) -> DataFrame:
        """Return `line_count` and totals per dimension version.

        Aggregates before the join to reduce the number of rows joined.
        """

    def totals_by_label(self, labels: Labels, *date_columns: str) -> DataFrame:
        """Aggregate sales by date columns and label, combining members with the same label."""

    def stock(self, *dimensions: Dimension) -> DataFrame:
        """Return inventory facts joined to the given dimensions."""

    def calendar(self) -> DataFrame:
        """Return the date dimension, with one row per day."""


class WarehouseStarSchema(StarSchema):
    """A committed warehouse snapshot. Facts join to the dimension versions assigned at load time."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse.snapshot()

    def sales(self, *dimensions: Dimension) -> DataFrame:
        return self._joined(self._warehouse.read(FACT_SALES), *dimensions)

    def sales_per(self, dimension: Dimension, *group_by: Column) -> DataFrame:
        totals = _aggregate_sales(self.sales(), dimension, *group_by)
        return _join_dimension_attributes(
            totals, self._warehouse.read(dimension.table), dimension, hot_keys=False
        )

    def totals_by_label(self, labels: Labels, *date_columns: str) -> DataFrame:
        """Aggregate on numeric label keys to keep the shuffle small, then join the label text."""
        versions = {
            dim: self._warehouse.read(dim.table)
            .select(dim.key, struct("*").alias(dim.role))
            .select(dim.key, *columns)
            for dim, columns in labels.items()
        }
        label_keys = {dim: f"{dim.role}_label" for dim in labels}
        label_columns = {dim: versions[dim].columns[1:] for dim in labels}
        sales = join_date_dimension(self, self.sales(), *date_columns)
        for dim in _sort_by_join_order(labels):
            key_mapping = _map_to_canonical_keys(versions[dim], label_keys[dim])
            sales = lookup(sales, key_mapping, dim.key, "inner")
        totals = sales.groupBy(*date_columns, *label_keys.values()).agg(
            *sales_aggregates()
        )
        measure_columns = totals.columns[len(date_columns) + len(label_keys) :]
        for dim, label_key in label_keys.items():
            # Grouping by the join key lets the optimizer drop the join if no label column is used.
            label_df = versions[dim].groupBy(col(dim.key).alias(label_key))
            label_df = label_df.agg(
                *(first(name).alias(name) for name in label_columns[dim])
            )
            # Repartition to give the join its own shuffle, where skewed label keys can be split.
            totals = lookup(
                totals,
                label_df.repartition(F.hash(label_key)),
                label_key,
                hot_keys=False,
            )
        return totals.select(
            *date_columns, *chain(*label_columns.values()), *measure_columns
        )

    def stock(self, *dimensions: Dimension) -> DataFrame:
        return self._joined(self._warehouse.read(FACT_INVENTORY), *dimensions)

    def calendar(self) -> DataFrame:
        return self._warehouse.read(DIM_DATE)

    def _joined(self, facts: DataFrame, *dimensions: Dimension) -> DataFrame:
        columns = [*facts.columns, *(dimension.role for dimension in dimensions)]
        for dimension in _sort_by_join_order(dimensions):
            facts = _join_dimension_attributes(
                facts, self._warehouse.read(dimension.table), dimension
            )
        return facts.selectExpr(*columns)


class ExtractStarSchema(StarSchema):
    """The star schema an initial load of one sales channel would produce, without any writes.

    Each dimension is joined once, both to validate facts and to add its attributes.
    """

    def __init__(
        self, extracts: Extracts, channel: str = "order", period: Period | None = None
    ):
        self._extracts = extracts
        self._members = members_from_extracts(extracts)
        self._resolve, self._tables, default_period = _CHANNELS[channel]
        self._period = period or default_period

    def sales(self, *dimensions: Dimension) -> DataFrame:
        return _filter_accepted(
            self._resolved_sales(self._showing(dimensions)), *dimensions
        )

    def sales_per(self, dimension: Dimension, *group_by: Column) -> DataFrame:
        def get_other_members(dim: Dimension) -> DataFrame | None:
            return None if dim == dimension else self._showing(())(dim)

        totals = _aggregate_sales(
            _filter_accepted(self._resolved_sales(get_other_members), dimension),
            dimension,
            *group_by,
        )
        return _join_dimension_attributes(
            totals, self._members(dimension), dimension, hot_keys=False
        )

    def totals_by_label(self, labels: Labels, *date_columns: str) -> DataFrame:
        sales = join_date_dimension(self, self.sales(*labels), *date_columns)
        return sales.groupBy(*date_columns, *chain(*labels.values())).agg(
            *sales_aggregates()
        )

    def stock(self, *dimensions: Dimension) -> DataFrame:
        totals = aggregate_daily_movements(self._extracts["inventory_transactions"])
        member_provider = self._showing([*dimensions, PRODUCT.showing("unit_price")])
        return _filter_accepted(
            resolve_stock(totals, member_provider, self._period), *dimensions
        )

    def calendar(self) -> DataFrame:
        return build_calendar(self._extracts.spark, self._period)

    def _showing(self, dimensions: Sequence[Dimension]) -> MemberProvider:
        """Return a member provider that selects only keys and the requested attributes."""
        return lambda dim: _select_dimension_columns(
            self._members(dim), dim, dimensions
        )

    def _resolved_sales(self, member_provider: MemberProvider) -> DataFrame:
        tables = [self._extracts[name] for name in self._tables]
        return self._resolve(*tables, member_provider, self._period)


def join_date_dimension(star: StarSchema, facts: DataFrame, *columns: str) -> DataFrame:
    """Add date dimension columns. Also joining on `year_month` enables partition pruning.

    The date dimension has one narrow row per day, so it is safe to broadcast at any scale.
    """
    dates = star.calendar().select(
        "date_key", year_month("full_date").alias("year_month"), *columns
    )
    return facts.drop(*columns).join(broadcast(dates), ["date_key", "year_month"])


def _sort_by_join_order(dimensions: Iterable[Dimension]) -> list[Dimension]:
    """Put store, the smallest dimension, first and product last. The product join splits an
    order's lines across partitions, and they compress better when shuffled together."""
    return sorted(dimensions, key=lambda dim: (dim == PRODUCT, dim != STORE))


def _map_to_canonical_keys(versions: DataFrame, output_column: str) -> DataFrame:
    """Each key of the first column, with the least key whose other columns are equal as `name`."""
    key, *label_columns = versions.columns
    canonical_keys = versions.groupBy(*label_columns).agg(
        F.min(key).alias(output_column)
    )
    return lookup(
        versions, canonical_keys, label_columns, "inner", nulls_match=True
    ).select(key, output_column)


def _filter_accepted(resolved: DataFrame, *dimensions: Dimension) -> DataFrame:
    has_all_keys = all_of(isnotnull(dimension.key) for dimension in dimensions)
    return resolved.filter(col("accepted") & has_all_keys)


def _aggregate_sales(
    sales: DataFrame, dimension: Dimension, *group_by: Column
) -> DataFrame:
    return sales.groupBy(dimension.key, *group_by).agg(
        count("*").alias("line_count"), *sales_aggregates()
    )


def _join_dimension_attributes(
    df: DataFrame, versions: DataFrame, dimension: Dimension, hot_keys: bool = True
) -> DataFrame:
    projected = _select_dimension_columns(versions, dimension, [dimension])
    attributes = projected.select(dimension.key, struct("*").alias(dimension.role))
    return lookup(df, attributes, dimension.key, "inner", hot_keys=hot_keys)


def _select_dimension_columns(
    members: DataFrame, dimension: Dimension, requested: Sequence[Dimension]
) -> DataFrame:
    projections = [dim.shown for dim in requested if dim == dimension]
    if None in projections:
        return members
    required_columns = {dimension.id, dimension.key}.union(*projections)
    return members.select(
        [column for column in members.columns if column in required_columns]
    )
