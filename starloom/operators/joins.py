"""Join helpers that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    lead,
    lit,
    row_number,
    when,
)

from starloom.sources.scratch import ScratchSpace

# A column name, a sequence of names, or a mapping from left to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]

VERSIONS_PER_BLOCK = 32


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Add the other columns of `table`, which has few rows per key, to `rows`, which may have many.

    Spark broadcasts `table` if it measures it as small. Otherwise adaptive execution splits the
    partitions of hot keys, but only if both sides are shuffled for this join alone: it gives up
    where an aggregate or window before or after the join shares its partitioning. Comparing
    `greatest(key, key)` in place of the key keeps the join's partitioning to itself. That also
    stops filters from crossing the join, so turn `hot_keys` off where `rows` has few rows per key.
    """
    join_keys = _normalize_join_keys(on)
    right_aliases = {right: f"_probe_{right}" for right in join_keys.values()}
    equality_op = "<=>" if nulls_match else "="
    # A semi or anti join often precedes a lookup on the same key, so it needs a different wrapper.
    wrapper_fn = "least" if how in ("left_semi", "left_anti") else "greatest"
    key_template = f"{wrapper_fn}({{0}}, {{0}})" if hot_keys else "{0}"
    condition = expr(
        " AND ".join(
            f"{key_template.format(left)} {equality_op} {key_template.format(right_aliases[right])}"
            for left, right in join_keys.items()
        )
    )
    if where is not None:
        condition &= where
    return rows.join(
        lookup_table.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def found_in(
    rows: DataFrame, other: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose join key exists in `other` (semi join). Either side may be skewed."""
    return lookup(
        rows, _distinct_keys(other, on), on, "left_semi", nulls_match=nulls_match
    )


def anti_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose join key does not exist in `other`. Either side may be skewed."""
    return lookup(
        rows, _distinct_keys(other, on), on, "left_anti", nulls_match=nulls_match
    )


def join_headers_to_lines(
    lines: DataFrame, headers: DataFrame, join_key: str
) -> DataFrame:
    """Join each line to its header, and keep one row for each header without lines.

    Equivalent to a left join from the headers, but that form could not split skew on the line side.
    """
    line_cols = [
        name
        for name in lines.columns
        if name == join_key or name not in headers.columns
    ]
    return lookup(lines.select(line_cols), headers, join_key, "inner").unionByName(
        anti_join(headers, lines, join_key), allowMissingColumns=True
    )


def min_max(column: str) -> Column:
    """Aggregate a column into a `[min, max]` array."""
    return array(F.min(column), F.max(column))


def filter_to_batch_range(
    rows: DataFrame, batch: DataFrame, column: str, bounds: Sequence | None = None
) -> DataFrame:
    """Filter a large stored table to a batch's id range before joining the two.

    No matches are lost, and Parquet statistics let the scan skip row groups outside the range. The
    batch is scanned for the column's `min_max` unless precomputed `bounds` are provided.
    """
    lower, upper = bounds or batch.agg(min_max(column)).first()[0]
    return rows.filter(col(column).between(lit(lower), lit(upper)))


def lookup_as_of(
    rows: DataFrame,
    versions: DataFrame,
    join_key: str,
    date_col: str,
    scratch: ScratchSpace,
    backdate_first: bool = True,
) -> DataFrame:
    """As-of join each row to the version valid on its `date_col`. Unmatched rows get nulls.

    A version is valid from its `effective_date` until the entity's next version starts. With
    `backdate_first`, the first version also covers all earlier dates.

    A plain range join compares every row of a hot key with every version of that key. For long
    histories, each row is therefore first matched to a block of consecutive versions through a
    small index.
    """
    entity_window = Window.partitionBy(join_key).orderBy("effective_date")
    position = row_number().over(entity_window) - 1
    has_start = position > 0 if backdate_first else lit(True)
    intervals_df = versions.withColumns(
        {
            "_block": floor(position / VERSIONS_PER_BLOCK),
            "_from": when(has_start, col("effective_date")),
            "_until": lead("effective_date").over(entity_window),
        }
    )
    later_blocks = intervals_df.filter("_block > 0").groupBy(join_key, "_block")
    index_df, metrics = scratch.save_measured(
        later_blocks.agg(
            expr("min(_from) AS _from"), expr("max_by(_until, _from) AS _until")
        ),
        blocks=count("*"),
    )

    is_effective = expr(
        f"{date_col} >= coalesce(_from, {date_col}) AND (_until IS NULL OR {date_col} < _until)"
    )
    if metrics["blocks"]:
        with_block_df = lookup(rows, index_df, join_key, where=is_effective).drop(
            "_from", "_until"
        )
        joined_df = lookup(
            with_block_df.fillna(0, "_block"),
            intervals_df,
            [join_key, "_block"],
            where=is_effective,
        )
    else:
        joined_df = lookup(rows, intervals_df, join_key, where=is_effective)
    return joined_df.drop("_block", "_from", "_until")


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _distinct_keys(rows: DataFrame, on: JoinKeys) -> DataFrame:
    return rows.select(*_normalize_join_keys(on).values()).distinct()
