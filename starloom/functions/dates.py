"""Column expressions for dates and timezone-naive timestamps.

None of them converts through the session time zone, so results are the same in every zone,
even for timestamps in a daylight-saving gap.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    datediff,
    dayofweek,
    floor,
    hour,
    length,
    lit,
    make_date,
    make_dt_interval,
    month,
    rpad,
    weekday,
    when,
    year,
)

# The date with key 1, the expiry date of current SCD2 rows, and an empty fact table's watermark.
DATE_KEY_EPOCH = date(2020, 1, 1)
END_OF_TIME = date(9999, 12, 31)
INITIAL_WATERMARK = date(1900, 1, 1)

# Month and day names are padded to the longest one: "September", "Wednesday".
NAME_WIDTH = 9

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. Empty if `first` is after `last`."""

    first: date
    last: date

    @classmethod
    def years(cls, first_year: int, last_year: int) -> Period:
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def split(self, num_parts: int) -> list[Period]:
        """Split this period into contiguous periods of nearly equal length."""
        offsets = sorted(
            {self.days * part // num_parts for part in range(num_parts + 1)}
        )
        return [
            Period(self.first + timedelta(start), self.first + timedelta(end - 1))
            for start, end in pairwise(offsets)
        ]

    def covers(self, column: str) -> Column:
        """Test if a date or timestamp is in range; false for null. Supports predicate pushdown."""
        value = col(column)
        end_exclusive = date_add(lit(self.last), 1)
        return value.isNotNull() & (value >= lit(self.first)) & (value < end_exclusive)


# Default calendar ranges: one for orders and inventory, a shorter one for point-of-sale data.
ORDER_CALENDAR = Period.years(2020, 2025)
POS_CALENDAR = Period.years(2020, 2024)


def cast_to_date(column: str) -> Column:
    return col(column).cast("date")


def date_key(day: Column) -> Column:
    """Derive the date key directly from the date, so facts need no date dimension lookup."""
    return (datediff(day, lit(DATE_KEY_EPOCH)) + 1).cast("bigint")


def year_month(moment: Column | str) -> Column:
    """Return the year and month as a yyyyMM integer."""
    return year(moment) * 100 + month(moment)


def month_index(moment: Column | str) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return year(moment) * 12 + month(moment) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a `month_index` value."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def month_name(day: Column | str) -> Column:
    return rpad(date_format(day, "MMMM"), NAME_WIDTH, " ")


def day_name(day: Column | str) -> Column:
    return rpad(date_format(day, "EEEE"), NAME_WIDTH, " ")


def day_of_week(moment: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(moment) - 1


def is_weekend(moment: Column | str) -> Column:
    return day_of_week(moment).isin(0, 6)


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year, which is the year of that week's Thursday."""
    return year(date_add(day, 3 - weekday(day)))


def hour_start(column: str) -> Column:
    midnight = cast_to_date(column).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(column))


def micros_between(start: str, end: str) -> Column:
    """Return the wall-clock microseconds from `start` to `end`."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    seconds_width = len("2020-01-01 00:00:00")
    micros_width = len("2020-01-01 00:00:00.000000")
    text = timestamp.cast("string")
    with_decimal_point = when(length(text) == seconds_width, concat(text, lit(".")))
    return rpad(with_decimal_point.otherwise(text), micros_width, "0")
