from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starloom.functions import dates
from starloom.functions.dates import ORDER_CALENDAR, POS_CALENDAR, Period
from starloom.functions.money import Rates, order_amounts, web_amounts
from starloom.functions.rules import build_null_checks, verdict
from starloom.functions.text import ascii_upper, full_name, split_name, size_text
from starloom.operators.calendar import (
    build_calendar,
    mark_holidays,
    get_covering_period,
)
from tests.shop import create_df, create_source_df, values


def compute_amounts(spark, amount_columns, **line_values):
    df = create_source_df(spark, "order_details", [line_values])
    return values(df.withColumns(amount_columns), *amount_columns)[0]


def test_order_amounts_are_each_rounded_once(spark):
    actual = compute_amounts(spark, order_amounts(), unit_price="0.09", discount="0.50")
    assert actual == ("0.05", "0.05", "0.06", "0.01")


def test_refunds_round_half_away_from_zero(spark):
    actual = compute_amounts(
        spark, order_amounts(), unit_price="0.09", discount="0.50", quantity=-1
    )
    assert actual == ("-0.05", "-0.05", "-0.06", "-0.01")


def test_amount_is_null_on_decimal_overflow(spark):
    actual = compute_amounts(
        spark, order_amounts(), unit_price="99999999.99", quantity=2
    )
    assert actual == ("0.00", None, None, "59999999.99")


def test_web_amounts_use_a_flat_margin(spark):
    actual = compute_amounts(spark, web_amounts(), unit_price="699.99")
    assert actual == ("0.00", "699.99", "559.99", "140.00")
    assert (
        compute_amounts(spark, web_amounts(Rates(web_margin=Decimal("0.25"))))[-1]
        == "2.50"
    )


@given(
    st.lists(
        st.tuples(
            st.decimals(-9999, 9999, places=2),
            st.integers(-99, 99),
            st.decimals(-1, 2, places=2),
        ),
        min_size=30,
    )
)
def test_profit_equals_exact_decimal_arithmetic(spark, order_lines):
    df = create_df(
        spark,
        "unit_price decimal(10,2), quantity int, discount decimal(4,2)",
        order_lines,
    )
    for row in df.withColumns(order_amounts()).collect():
        exact_profit = (
            row.unit_price * row.quantity * (1 - row.discount) * Decimal("0.3")
        )
        assert row.profit_amount == exact_profit.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_calendar_days_at_year_and_week_boundaries(spark):
    calendar_df = build_calendar(spark, ORDER_CALENDAR).filter(
        "date_key IN (1, 60, 367, 1097, 1826, 2192)"
    )
    columns = (
        "full_date",
        "year",
        "week",
        "day_of_week",
        "month_name",
        "day_name",
        "is_weekend",
    )
    assert values(calendar_df, *columns) == [
        ("2020-01-01", 2020, 1, 3, "January  ", "Wednesday", False),
        ("2020-02-29", 2020, 9, 6, "February ", "Saturday ", True),
        ("2021-01-01", 2021, 53, 5, "January  ", "Friday   ", False),
        ("2023-01-01", 2023, 52, 0, "January  ", "Sunday   ", True),
        ("2024-12-30", 2024, 1, 1, "December ", "Monday   ", False),
        ("2025-12-31", 2025, 1, 3, "December ", "Wednesday", False),
    ]


def test_calendar_range_is_inclusive_and_empty_when_reversed(spark):
    assert build_calendar(spark, POS_CALENDAR).count() == 1827
    assert build_calendar(spark, Period.years(2021, 2020)).count() == 0
    assert get_covering_period(create_df(spark, "day date", []), "day").days == 0


def test_duplicate_holiday_is_flagged_once(spark):
    holidays_df = create_df(spark, "full_date date", [(date(2020, 1, 2),)] * 2)
    calendar_df = mark_holidays(
        build_calendar(spark, Period(date(2020, 1, 1), date(2020, 1, 3))), holidays_df
    )
    assert values(calendar_df, "date_key", "is_holiday") == [
        (1, False),
        (2, True),
        (3, False),
    ]


@given(st.dates(date(2020, 1, 1), date(2020, 1, 20)), st.integers(1, 30))
def test_period_split_covers_each_day_exactly_once(end_date, num_parts):
    period = Period(date(2020, 1, 3), end_date)
    days = [
        part.first.toordinal() + n
        for part in period.split(num_parts)
        for n in range(part.days)
    ]
    assert days == list(range(period.first.toordinal(), end_date.toordinal() + 1))


def test_ntz_timestamps_are_unaffected_by_dst_gap(spark):
    timestamps = [(datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 2, 30, 0, 120))]
    result_df = create_df(
        spark, "before timestamp_ntz, skipped timestamp_ntz", timestamps
    ).select(
        dates.hour_start("skipped"),
        dates.micros_between("before", "skipped"),
        dates.format_timestamp(col("before")),
        dates.format_timestamp(col("skipped")),
    )
    assert tuple(result_df.first()) == (
        datetime(2023, 3, 12, 2),
        dates.MICROS_PER_HOUR + 120,
        "2023-03-12 01:30:00.000000",
        "2023-03-12 02:30:00.000120",
    )


def test_names_are_split_on_each_space(spark):
    names_df = create_df(
        spark, "name string", [("Mia Ann Lee",), ("Sam",), (" Kim",), ("Al  Wu",)]
    )
    parts = values(names_df.withColumns(split_name("name")), "first_name", "last_name")
    assert parts == [("", "Kim"), ("Al", ""), ("Mia", "Ann"), ("Sam", "")]


def test_text_helpers(spark):
    result_df = spark.range(1).select(
        full_name(lit("Sam"), lit(None)),
        ascii_upper(lit("ın in")),
        *(size_text(lit(size)) for size in (1023, 1024, 3 * 2**29, 2**50)),
    )
    assert tuple(result_df.first()) == (
        None,
        "ıN IN",
        "1023 bytes",
        "1.0 kB",
        "1.5 GB",
        "1024.0 TB",
    )


def test_verdict_lists_all_rejection_reasons_except_implied_ones(spark):
    df = create_df(
        spark, "a int, b int, c int", [(1, 1, 1), (1, None, None), (None, None, None)]
    )
    validated_df = df.withColumns(
        verdict(build_null_checks("abc"), implied_by={"b": "a"})
    )
    assert values(validated_df, "accepted", "reasons") == [
        (False, "a,c"),
        (False, "b,c"),
        (True, ""),
    ]
