"""Tests for the period, change, trend and smoothing operators."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlens.functions.dates import Period, shift_month
from beatlens.operators import periods, series, smoothing, trends
from tests.support import make_df, rows, utc, values

START_DATE = date(2018, 1, 1)
SERIES_COLUMNS = "month", "n"


def make_monthly_df(**counts_by_key):
    records = [
        (key, shift_month(START_DATE, step), step + 1, n)
        for key, counts in counts_by_key.items()
        for step, n in enumerate(counts)
    ]
    return make_df("key string, month date, step int, n double", records[::-1])


def test_reporting_window_is_anchored_to_latest_event():
    events_df = make_df(
        "at timestamp", [utc("2024-02-29T23:30"), utc("2020-01-01T00:00"), None]
    )
    assert periods.reporting_window(events_df, "at") == Period(
        date(2023, 3, 1), date(2024, 2, 1)
    )
    assert (
        periods.reporting_window(events_df, "at", 3, offset=3).label
        == "September to November 2023"
    )
    with pytest.raises(ValueError, match="no period"):
        periods.reporting_window(events_df.filter("at IS NULL"), "at")


def test_period_counts_cover_same_periods_for_all_groups():
    records = [
        ("a", utc("2021-01-31T23:00")),
        ("a", utc("2021-01-02")),
        (None, utc("2021-03-01")),
    ]
    events_df = make_df("key string, at timestamp", records)
    counts_df = periods.period_counts(events_df, "at", "month", ["key"])
    assert [row[2] for row in rows(counts_df)] == [2, 0, 0, 0, 0, 1]
    assert periods.period_counts(make_df("at timestamp", []), "at", "week").isEmpty()


def test_change_classes_include_upper_bound():
    monthly_df = make_monthly_df(
        a=[100, 95], b=[100, 99], c=[100, 101], d=[100, 105], e=[100, 106], f=[0, 5]
    )
    february = Period.ending(date(2018, 2, 1), 1)
    compared_df = periods.compare_periods(
        monthly_df, *SERIES_COLUMNS, february, ["key"]
    )
    assert values(compared_df, "change_class", "key") == [
        *periods.CHANGE_CLASSES,
        "rising",
        None,
    ]


def test_splice_series():
    annual_counts = [
        (date(2015, 4, 1), 120),
        (date(2017, 4, 1), 240),
        (date(2018, 4, 1), 999),
    ]
    monthly_counts = [(date(2018, 7, 1), 1), (date(2018, 9, 1), 7)]
    spliced_df = periods.splice_series(
        make_df("year_start date, n bigint", annual_counts),
        make_df("month_start date, n bigint", monthly_counts),
        "n",
        cutover=date(2018, 8, 1),
        last_month=date(2018, 9, 1),
    )
    assert values(spliced_df, "n", "month_start") == [10] * 12 + [None] * 12 + [
        20
    ] * 16 + [0, 7]


def test_multiple_calendar_dates_flag_period_once():
    days = [("a", date(2018, 2, 3)), ("a", date(2018, 2, 9)), ("z", date(2018, 1, 1))]
    calendar_df = make_df("key string, day date", days)
    flagged_df = periods.flag_calendar_periods(
        make_monthly_df(a=[1, 1]),
        "month",
        "month",
        calendar_df,
        "day",
        ["key"],
        "listed",
    )
    assert values(flagged_df, "listed", "month") == [False, True]


def test_changes_do_not_leak_between_series():
    changes_df = series.add_period_change(
        make_monthly_df(a=[0, 4, 6], b=[9]), *SERIES_COLUMNS, ["key"]
    )
    assert rows(changes_df, "key", "step", "difference", "relative_change") == [
        ("a", 1, None, None),
        ("a", 2, 4, None),
        ("a", 3, 2, 0.5),
        ("b", 1, None, None),
    ]


def test_rolling_aggregates_require_full_window():
    totals_df = series.add_rolling_total(
        make_monthly_df(a=range(1, 14)), *SERIES_COLUMNS, "year"
    )
    assert values(totals_df, "year", "month") == [None] * 11 + [78, 90]
    means_df = series.add_moving_average(
        make_monthly_df(a=[1, 3, None, 5, 0]), *SERIES_COLUMNS, "mean", n=2
    )
    assert values(means_df, "mean", "month") == [None, 2, None, None, 2.5]


def test_index_and_growth():
    monthly_df = make_monthly_df(a=[10, 100, 110, 165, 165], b=[0, 5])
    indexed_df = series.index_to_first_period(
        monthly_df, *SERIES_COLUMNS, ["key"]
    ).filter("step = 2")
    assert rows(indexed_df, "index_value", "change_from_start") == [
        (10, 9),
        (None, None),
    ]
    assert rows(
        series.compute_average_growth(monthly_df, *SERIES_COLUMNS, ["key"], 3)
    ) == [("a", 0.1), ("b", None)]


def test_largest_change_since():
    monthly_df = make_monthly_df(
        a=[0, 50, 51, 52, 53, 54, 55, 45], b=[1, 2, 9], c=[1, 5, 1], d=[1, 9], e=[3]
    )
    result_df = series.find_largest_change_since(monthly_df, *SERIES_COLUMNS, ["key"])
    assert rows(
        result_df, "key", "stands_out", "larger_period", "largest_on_record"
    ) == [
        ("a", True, date(2018, 2, 1), False),
        ("b", True, None, True),
        *((key, False, None, False) for key in "cde"),
    ]


def test_linear_trend():
    monthly_df = make_monthly_df(
        a=[10, 12, 11, 15, 17],
        b=[0.3, 0.2, 0.1],
        c=[0.1] * 4,
        d=[1, None, 2],
        e=[0.1, 0.7, 0.1],
    )
    fits_df = trends.fit_linear_trend(monthly_df, "step", "n", ["key"])
    actual = rows(
        fits_df, "key", "slope", "intercept", "std_error", "p_value", "direction"
    )
    assert actual == [
        pytest.approx(("a", 1.7, 7.9, 0.412311, 0.025865, "rising"), abs=1e-6),
        pytest.approx(("b", -0.1, 0.4, 0, 0, "falling")),
        pytest.approx(("c", 0, 0.1, 0, None, "flat")),
        ("d", None, None, None, None, "flat"),
        pytest.approx(("e", 0, 0.3, 0.346410, 1, "flat"), abs=1e-6),
    ]


def test_share_trend_requires_significance_and_minimum_slope():
    year = Period.ending(date(2018, 12, 1), 12)
    events = [
        (key, month, i < 100 + monthly_increase * step)
        for key, monthly_increase in (("fast", 10), ("slow", 1))
        for step, month in enumerate(year.month_starts())
        for i in range(400)
    ]
    events_df = make_df("key string, month date, armed boolean", events)
    result_df = trends.fit_share_trend(
        events_df, "month", year, F.col("armed"), ["key"]
    )
    assert rows(result_df, "key", "annual_slope", "direction", "verdict") == [
        pytest.approx(("fast", 0.3, "rising", "increased")),
        pytest.approx(("slow", 0.03, "rising", "unchanged")),
    ]


def test_baseline_vs_recent():
    june = date(2018, 6, 1)
    windows = (
        Period.ending(date(2018, 2, 1), 2),
        Period.ending(june, 2),
        Period.ending(june, 3),
    )
    compared_df = trends.compare_baseline_to_recent(
        make_monthly_df(a=[9, 7, 8, 1, 2, 3]), *SERIES_COLUMNS, *windows
    )
    assert rows(compared_df, "baseline", "recent", "slope", "reportable") == [
        (8, 2.5, 1, True)
    ]


def test_injected_spike_is_detected_across_series_levels_and_lengths():
    rng, cases = np.random.default_rng(4), {}
    for level in (0.2, 3, 40, 5000):
        for length in (9, 20, 25, 30, 37, 51):
            signal = (
                1 + 0.3 * np.sin(np.arange(length) * np.pi / 6) + np.arange(length) / 50
            )
            counts = rng.poisson(level * signal).astype(float)
            counts[length // 2] += 10 * max(counts.max(), 1)
            cases[f"{level} {length}"] = counts
    flagged_df = smoothing.detect_anomalies(
        make_monthly_df(**cases), *SERIES_COLUMNS, 12, ["key"]
    )
    anomalies = rows(flagged_df.filter("anomaly"), "key", "step")
    for key, counts in cases.items():
        assert (key, len(counts) // 2 + 1) in anomalies
        assert sum(row[0] == key for row in anomalies) <= len(counts) // 5


def test_anomalies_are_capped_at_20_percent_with_ties_broken_by_earliest_period():
    counts = [0.0] * 19
    counts[3], counts[7], counts[11], counts[15] = 5, 9, 5, 5
    flagged_df = smoothing.detect_anomalies(
        make_monthly_df(a=counts), *SERIES_COLUMNS, 12
    )
    assert values(flagged_df.filter("anomaly"), "step", "step") == [4, 8, 12]


def test_spikes_are_ranked_by_relative_residual():
    cases = [
        (10, 5.0, True),
        (0, 1.0, True),
        (20, 10.0, True),
        (1, -8.0, True),
        (5, 4.0, False),
    ]
    flagged_df = make_df(
        "month date, n int, remainder double, anomaly boolean",
        [(shift_month(START_DATE, step), *case) for step, case in enumerate(cases)],
    )
    summary_df = smoothing.summarize_anomalies(
        flagged_df, *SERIES_COLUMNS, Period.quarter_of(date(2018, 5, 1)), k=1
    )
    assert [row[1:] for row in rows(summary_df.drop("n", "remainder", "anomaly"))] == [
        ("past", "high", 2, False),
        ("past", "high", 1, True),
        ("past", "high", 2, False),
        ("current", "low", None, False),
        ("current", "none", None, False),
    ]


def test_trend_features():
    noise = np.random.default_rng(5).normal(100, 5, 120)
    monthly_df = make_monthly_df(falling=range(40, 0, -1), level=[7] * 40, noise=noise)
    components_df = smoothing.decompose(monthly_df, *SERIES_COLUMNS, 12, ["key"])
    falling, constant, noisy = rows(
        smoothing.compute_trend_features(components_df, "month", ["key"])
    )
    assert falling[1:] == pytest.approx((1, -np.linalg.norm(np.arange(40) - 19.5)))
    assert constant[1:] == (None, 0)
    assert noisy[1] < 0.5


def test_loess_ignores_null_values():
    curve = [step**2 - 3.0 * step for step in range(12)]
    curve_with_null = [None if step == 5 else n for step, n in enumerate(curve)]
    smoothed_df = smoothing.loess_smooth(
        make_monthly_df(a=curve_with_null, b=[1, 2, 3], c=[None]), "step", "n", ["key"]
    )
    actual = [row[2] for row in rows(smoothed_df, "key", "step", "smooth")]
    assert actual == pytest.approx(curve_with_null + [None] * 4, abs=1e-9)
