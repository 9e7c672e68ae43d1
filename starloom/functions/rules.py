"""Row-level validation rules that accept a row or list all of its rejection reasons."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def verdict(
    rules: Mapping[str, Column], implied_by: Mapping[str, str] | None = None
) -> dict[str, Column]:
    """Build the `accepted` and `reasons` columns. Reasons are comma-separated, in rule order.

    Args:
        rules: Maps each rejection reason to a non-null condition that is true for invalid rows.
        implied_by: Maps a reason to another that suppresses it when both apply. For example, a
            missing order already implies a missing customer.

    `accepted` is a plain conjunction, so filters on it are pushed down through joins to the scans.
    """
    implied_by = implied_by or {}
    reason_cols = [
        when(
            violated & ~rules[implied_by[reason]] if reason in implied_by else violated,
            reason,
        )
        for reason, violated in rules.items()
    ]
    return {
        "accepted": all_of(~violated for violated in rules.values()),
        "reasons": concat_ws(",", *reason_cols),
    }


def build_null_checks(columns: Iterable[str]) -> dict[str, Column]:
    """Build a not-null rule for each column, keyed by column name."""
    return {column: col(column).isNull() for column in columns}
