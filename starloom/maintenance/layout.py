"""Z-ordering of fact tables to enable data skipping on any of several ID columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit

from starloom.functions.ranks import z_order
from starloom.model.table import Table
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

# Each column is split into 2 ** BAND_BITS quantile bands with roughly equal row counts.
BAND_BITS = 8

# The band boundaries for each column, or None for a column with no non-null values.
BandBoundaries = Sequence[Sequence[int] | None]


def compute_band_boundaries(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that computes the `BandBoundaries` of integer columns."""
    quantiles = ", ".join(str(n / 2**BAND_BITS) for n in range(1, 2**BAND_BITS))
    return array(
        [expr(f"percentile_approx({name}, array({quantiles}))") for name in columns]
    )


def in_z_order(
    rows: DataFrame, table: Table, ranges: int, cuts: BandBoundaries | None = None
) -> DataFrame:
    """Sort rows by partition, then by the Z-order of the table's `looked_up_by` columns.

    The table key is sorted last so that rows with a skewed ID can span range partitions. Computing
    the band boundaries takes an extra scan unless precomputed ones are passed as `cuts`.
    """
    z_value = z_order([col(f"{name}_band") for name in table.looked_up_by], BAND_BITS)
    sort_columns = [*filter(None, [table.partition]), "curve", *table.key]
    banded_df = _with_bands(rows, table.looked_up_by, cuts)
    z_indexed_df = banded_df.select(*table.columns, z_value.alias("curve"))
    return z_indexed_df.repartitionByRange(ranges, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def compute_lookup_costs(
    warehouse: Warehouse,
    fact: Table,
    columns: Sequence[str],
    quantity_column: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute `row_count`, `total_quantity` and `rows_to_read` per `column_name` and `id`.

    `rows_to_read` counts the rows in all files whose min/max range contains the ID. To avoid a
    range join, a running sum ordered by ID adds each file's count at its min and subtracts it after
    its max. The sum is computed within each ID band and offset by the total of the preceding bands.
    """
    snapshot = warehouse.snapshot()
    file_path = col("_metadata.file_path") if snapshot.has_rows(fact) else lit("")
    facts_df = snapshot.read(fact)
    unpivoted_df = facts_df.unpivot(
        [quantity_column], list(columns), "column_name", "id"
    ).dropna(subset="id")
    id_totals = unpivoted_df.groupBy("column_name", "id").agg(
        count("*").alias("row_count"), F.sum(quantity_column).alias("total_quantity")
    )
    bounds_sql = ", ".join(
        f"struct('{name}' AS column_name, {agg_func}({name}) AS id, {sign}count({name}) AS change)"
        for name in columns
        for agg_func, sign in (("min", ""), ("max", "-"))
    )
    file_bounds = (
        facts_df.withColumn("file", file_path)
        .groupBy("file")
        .agg(expr(f"array({bounds_sql}) AS edges"))
    )
    events = scratch.save(
        id_totals.withColumn("change", lit(0)).unionByName(
            file_bounds.select(inline("edges")).dropna(subset="id"),
            allowMissingColumns=True,
        )
    )
    events = _with_bands(events, ["id"]).withColumnRenamed("id_band", "band")

    net_change = F.sum("change")
    across_bands_window = Window.partitionBy("column_name").orderBy("band")
    offsets = events.groupBy("column_name", "band").agg(net_change.alias("change"))
    offsets = offsets.withColumn(
        "start", net_change.over(across_bands_window) - col("change")
    ).drop("change")
    within_band_window = Window.partitionBy("column_name", "band").orderBy(
        "id", -F.sign("change")
    )
    return (
        lookup(events, offsets, ["column_name", "band"], hot_keys=False)
        .withColumn("rows_to_read", col("start") + net_change.over(within_band_window))
        .filter("change = 0")
        .select(*id_totals.columns, "rows_to_read")
    )


def _with_bands(
    rows: DataFrame, columns: Sequence[str], cuts: BandBoundaries | None = None
) -> DataFrame:
    """Add a `<column>_band` index for each integer column. Nulls are assigned to band 0.

    The binary search is unrolled, one bit per step, because Spark generates code for plain
    expressions but interprets a loop over an array.
    """
    cuts = cuts or rows.agg(compute_band_boundaries(columns)).first()[0]
    rows = rows.withColumns({f"{name}_band": lit(0) for name in columns})
    for bit in reversed(range(BAND_BITS)):
        band_exprs = {}
        for name, boundaries in zip(columns, cuts, strict=True):
            if boundaries:
                band = f"{name}_band"
                midpoints = ", ".join(
                    f"{boundary}L"
                    for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
                )
                band_exprs[band] = expr(
                    f"2 * {band} + if(array({midpoints})[{band}] < {name}, 1, 0)"
                )
        rows = rows.withColumns(band_exprs)
    return rows
