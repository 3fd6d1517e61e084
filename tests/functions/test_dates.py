from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatlens.functions.dates import (
    Period,
    fiscal_year_start,
    period_start,
    periods_between,
    quarter_name,
    utc_date,
)
from tests.support import make_df, utc, values

months = st.dates(date(1990, 1, 1), date(2100, 1, 1)).map(
    lambda day: day.replace(day=1)
)


def test_utc_date_changes_at_utc_midnight():
    timestamps = [
        utc("2021-06-30T23:59:59.9"),
        utc("2021-07-01T00:00"),
        utc("1969-12-31T23:00"),
        None,
    ]
    dates = values(make_df("at timestamp", timestamps), utc_date("at"))
    assert dates == [date(2021, 6, 30), date(2021, 7, 1), date(1969, 12, 31), None]


@pytest.mark.parametrize(
    ("grain", "starts"),
    [
        ("week", [date(2021, 8, 23), date(2021, 8, 23), date(2021, 8, 30)]),
        ("sunday_week", [date(2021, 8, 22), date(2021, 8, 29), date(2021, 8, 29)]),
        ("month", [date(2021, 8, 1)] * 3),
        ("quarter", [date(2021, 7, 1)] * 3),
        ("year", [date(2021, 1, 1)] * 3),
    ],
)
def test_period_start_across_week_boundaries(grain, starts):
    df = make_df("day date", [date(2021, 8, day) for day in (28, 29, 30)])
    assert values(df, period_start("day", grain)) == starts


def test_period_start_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        period_start("day", "fortnight")


def test_periods_between_returns_null_for_reversed_range():
    df = make_df("first date", [date(2021, 1, 31), date(2021, 5, 1), None])
    actual = values(df, periods_between(F.col("first"), date(2021, 2, 3), "month"))
    assert actual == [[date(2021, 1, 1), date(2021, 2, 1)], None, None]


def test_fiscal_year_starts_in_april():
    df = make_df("day date", [date(2020, 3, 31), date(2020, 4, 1)])
    assert values(df, fiscal_year_start("day")) == [date(2019, 4, 1), date(2020, 4, 1)]


def test_period_ending_in_february_includes_leap_day():
    year = Period.ending(date(2024, 2, 1), 12)
    assert (year.first_month, year.last_day) == (date(2023, 3, 1), date(2024, 2, 29))
    assert year.days == 366
    assert year.shifted(-12).last_day == date(2023, 2, 28)


def test_period_and_quarter_labels():
    march = date(2022, 3, 1)
    assert Period.ending(march, 12).label == "April 2021 to March 2022"
    assert Period.ending(march, 3).label == "January to March 2022"
    assert Period.ending(march, 1).label == "March 2022"
    assert (quarter_name(march), quarter_name(date(2021, 10, 1), "-")) == (
        "2022_q1",
        "2021-q4",
    )


def test_period_includes_entire_last_day():
    timestamps = [
        "2021-02-28T23:59:59",
        "2021-03-01T00:00",
        "2021-03-31T23:59:59",
        "2021-04-01T00:00",
    ]
    march = Period.ending(date(2021, 3, 1), 1)
    in_period = values(
        make_df("at timestamp", map(utc, timestamps)), march.holds_time("at")
    )
    assert in_period == [False, True, True, False]


@given(months, st.integers(1, 60))
def test_consecutive_periods_are_contiguous(last_month, n_months):
    period = Period.ending(last_month, n_months)
    assert period.months == len(period.month_starts()) == n_months
    assert period.shifted(-n_months).end == period.first_month


@given(months)
def test_quarter_contains_given_month(month):
    quarter = Period.quarter_of(month)
    assert month in quarter.month_starts()
    assert quarter.first_month.month in (1, 4, 7, 10)
