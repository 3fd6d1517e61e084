"""Reporting windows and gap-filled time series built from timestamped events."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match, is_true
from beatlens.functions.dates import (
    Grain,
    Period,
    fiscal_year_start,
    period_start,
    periods_between,
    utc_date,
)
from beatlens.functions.ratios import Ratio, relative_change
from beatlens.operators.aggregation import count_by, total
from beatlens.operators.joins import join_group_summary, join_dimension
from beatlens.runtime import materialize_with_metrics

# Inclusive upper bound of each class; anything greater is "rising".
CHANGE_CLASSES = {
    "falling": -0.05,
    "slightly falling": -0.01,
    "constant": 0.01,
    "slightly rising": 0.05,
}


def add_periods(
    events: DataFrame, timestamp_col: str, grains: Mapping[str, Grain]
) -> DataFrame:
    """Add each event's UTC period start date for every ``column: grain`` entry in ``grains``."""
    event_date = utc_date(timestamp_col)
    return events.withColumns(
        {name: period_start(event_date, grain) for name, grain in grains.items()}
    )


def latest_month(timestamp_col: str) -> Column:
    """Return an aggregate expression for the first day of the latest event's UTC month."""
    return period_start(utc_date(F.max(timestamp_col)), "month")


def reporting_window(
    events: DataFrame, timestamp_col: str, months: int = 12, offset: int = 0
) -> Period:
    """Return the ``months``-month period ending ``offset`` months before the latest event's month.

    The bounds are plain dates, so ``Period.holds_time`` filters can be pushed down to the scan.
    """
    last_month = events.agg(latest_month(timestamp_col)).first()[0]
    if last_month is None:
        raise ValueError(
            f"no row has a {timestamp_col}, so there is no period to report on"
        )
    return Period.ending(last_month, months).shifted(-offset)


def fill_calendar(
    counts: DataFrame,
    series_keys: DataFrame,
    period_col: str,
    grain: Grain,
    first: date | None,
    last: date | None,
) -> DataFrame:
    """Zero-fill counts for each ``series_keys`` row and period from ``first`` through ``last``.

    Counts for other series or periods are dropped.
    """
    date_spine = series_keys.withColumn(
        period_col, F.explode(periods_between(first, last, grain))
    )
    measure_cols = counts.drop(*date_spine.columns).columns
    return join_group_summary(date_spine, counts, date_spine.columns).fillna(
        0, measure_cols
    )


def period_counts(
    events: DataFrame,
    timestamp_col: str,
    grain: Grain,
    by: Sequence[str] = (),
    first: date | None = None,
    last: date | None = None,
    into: str = "n",
) -> DataFrame:
    """Count events per group and ``period_start``, including empty periods.

    All groups share one date spine from ``first`` through ``last``, by default the events' range.
    """
    with_period = add_periods(events, timestamp_col, {"period_start": grain})
    counts, metrics = materialize_with_metrics(
        count_by(with_period, [*by, "period_start"], into),
        first=F.min("period_start"),
        last=F.max("period_start"),
    )
    groups = counts.select(*by).distinct()
    bounds = first or metrics["first"], last or metrics["last"]
    return fill_calendar(counts, groups, "period_start", grain, *bounds)


def average_per_unit(
    counts: DataFrame, value_col: str, **units: float | Column
) -> DataFrame:
    """Add ``per_<unit>`` averages, given the number of units in the period, e.g. ``week=52``."""
    return counts.withColumns(
        {
            f"per_{unit}": F.try_divide(value_col, F.lit(count))
            for unit, count in units.items()
        }
    )


def compare_periods(
    series: DataFrame,
    period_col: str,
    value_col: str,
    current_period: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the value over ``current_period`` and the two preceding periods, and classify the change.

    Returns ``current``, ``previous``, ``earlier``, ``change``, ``previous_change`` and
    ``change_class``. A change from a zero baseline is null.
    """
    period_filters = {
        name: current_period.shifted(-lag * current_period.months).holds_day(period_col)
        for lag, name in enumerate(("current", "previous", "earlier"))
    }
    totals = series.groupBy(*by).agg(
        *(
            total(F.when(in_period, F.col(value_col))).alias(name)
            for name, in_period in period_filters.items()
        )
    )
    change = Ratio(F.col("current") - F.col("previous"), "previous")
    cases = [
        (~change.exceeds(upper_bound), name)
        for name, upper_bound in CHANGE_CLASSES.items()
    ]
    return totals.withColumns(
        {
            "change": change.value,
            "previous_change": relative_change("previous", "earlier"),
            "change_class": first_match([*cases, (change.value.isNotNull(), "rising")]),
        }
    )


def splice_series(
    annual: DataFrame,
    monthly: DataFrame,
    value_col: str,
    cutover: date,
    last_month: date,
) -> DataFrame:
    """Build a monthly series from ``annual`` / 12 before ``cutover`` and ``monthly`` from then on.

    The inputs are keyed by fiscal ``year_start`` and by ``month_start``. The cutover's fiscal year
    has no usable total, so its pre-cutover months are forward-filled from the previous year. A
    missing year is null and a missing month is 0. ``basis`` records each row's source.
    """
    last_full_year = F.add_months(fiscal_year_start(F.lit(cutover)), -12)
    full_years = annual.filter(F.col("year_start") <= last_full_year)
    series_start = full_years.agg(
        F.coalesce(F.min("year_start"), F.lit(cutover)).alias("start")
    )
    date_spine = series_start.select(
        F.explode(periods_between(F.col("start"), last_month, "month")).alias(
            "month_start"
        )
    ).withColumn(
        "year_start", F.least(fiscal_year_start("month_start"), last_full_year)
    )

    joined = join_dimension(
        date_spine, full_years.withColumnRenamed(value_col, "_annual"), ["year_start"]
    )
    joined = join_dimension(joined, monthly, ["month_start"])
    before_cutover = F.col("month_start") < cutover
    return joined.select(
        "month_start",
        F.when(before_cutover, "annual").otherwise("monthly").alias("basis"),
        F.when(before_cutover, F.col("_annual") / 12)
        .otherwise(F.zeroifnull(value_col))
        .alias(value_col),
    )


def flag_calendar_periods(
    series: DataFrame,
    period_col: str,
    grain: Grain,
    calendar: DataFrame,
    date_col: str,
    join_keys: Sequence[str],
    into: str,
) -> DataFrame:
    """Flag periods that contain a ``calendar`` date with matching ``join_keys``."""
    period_flags = calendar.select(
        *join_keys,
        period_start(date_col, grain).alias(period_col),
        F.lit(True).alias(into),
    )
    flagged = join_dimension(series, period_flags.distinct(), [*join_keys, period_col])
    return flagged.select(*series.columns, is_true(into).alias(into))
