"""Jobs that compute search volumes and trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.dates import Period, period_start, utc_midnight
from beatlens.operators import series
from beatlens.operators.aggregation import sum_by, total, add_total_rows
from beatlens.operators.joins import zero_fill_counts, cross_join_levels
from beatlens.operators.peers import add_peer_median
from beatlens.operators.periods import (
    add_periods,
    average_per_unit,
    compare_periods,
    fill_calendar,
    flag_calendar_periods,
    period_counts,
    splice_series,
)
from beatlens.plans.geography import REGION
from beatlens.plans.lookups import event_calendar, historical_totals
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import CITYWIDE
from beatlens.runtime import materialize, materialize_with_metrics, once

# Start date of the weekly series, and the cutover from annual totals to individual records.
FIRST_WEEK = date(2018, 4, 1)
FIRST_COMPLETE_MONTH = date(2018, 8, 1)
DAYS_PER_YEAR = 365
WEEKS_PER_YEAR = 52
WEEKS_PER_QUARTER = 13
COMPARED_MONTHS = 36


@once
def city_months(study: Study) -> DataFrame:
    """Count citywide ``searches`` per ``month_start``, from the first search to the latest month."""
    months = period_counts(
        study.searches(), "searched_at", "month", last=study.last_month, into="searches"
    )
    return months.withColumnRenamed("period_start", "month_start")


@once
def region_months(study: Study) -> DataFrame:
    """Count monthly searches per region and citywide, over the same range as ``city_months``."""
    counts = count_searches(study.searches(REGION), REGION, "month_start")
    counts, metrics = materialize_with_metrics(
        add_total_rows(counts, REGION, CITYWIDE, ["searches"]),
        first=F.min("month_start"),
    )
    regions = study.geography.regions_and_city
    return fill_calendar(
        counts, regions, "month_start", "month", metrics["first"], study.last_month
    )


@once
def region_weeks(study: Study) -> DataFrame:
    """Count ``searches`` per region for every Sunday-to-Saturday week."""
    searches = study.searches(REGION).filter(
        F.col("searched_at") >= utc_midnight(FIRST_WEEK)
    )
    weekly = add_periods(searches, "searched_at", {"week_start": "sunday_week"})
    counts = materialize(count_searches(weekly, REGION, "week_start"))
    date_range = FIRST_WEEK, study.report_year.last_day
    return fill_calendar(
        counts, study.geography.regions, "week_start", "sunday_week", *date_range
    )


def reporting_windows(spark: SparkSession, data: StudySource) -> DataFrame:
    """Return total and average search counts for each reporting period."""
    study = Study.open(spark, data)
    months, metrics = materialize_with_metrics(
        count_searches(study.searches(), "month_start"), first=F.min("month_start")
    )
    year = study.report_year
    last_month = study.last_month
    windows = [
        ("last month", Period(last_month, last_month), None, None),
        ("last quarter", Period.quarter_of(last_month), None, WEEKS_PER_QUARTER),
        ("report year", year, DAYS_PER_YEAR, WEEKS_PER_YEAR),
        ("previous year", year.shifted(-12), DAYS_PER_YEAR, WEEKS_PER_YEAR),
        ("history", Period(metrics["first"] or last_month, last_month), None, None),
    ]
    rows = [
        F.struct(
            F.lit(name).alias("window_name"),
            F.lit(period.first_month).alias("first_day"),
            F.lit(period.last_day).alias("last_day"),
            F.lit(period.label).alias("label"),
            total(F.when(period.holds_day("month_start"), F.col("searches"))).alias(
                "searches"
            ),
            F.lit([period.months, days or period.days, weeks]).alias("units"),
        )
        for name, period, days, weeks in windows
    ]
    totals = months.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    units = F.col("units")
    averages = average_per_unit(
        totals, "searches", month=units[0], day=units[1], week=units[2]
    )
    return averages.drop("units")


def monthly_search_series(spark: SparkSession, data: StudySource) -> DataFrame:
    """Return monthly searches per region and citywide, with changes and rolling annual totals."""
    months = region_months(Study.open(spark, data))
    months = series.add_rolling_total(
        months, "month_start", "searches", "rolling_year", [REGION]
    )
    months = series.add_period_change(
        months, "month_start", "rolling_year", [REGION], lag=12
    )
    months = months.withColumnRenamed("difference", "rolling_difference")
    return series.add_period_change(months, "month_start", "searches", [REGION]).select(
        REGION,
        "month_start",
        "searches",
        "difference",
        "relative_change",
        "rolling_year",
        "rolling_difference",
    )


def annual_change_by_region(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare the report year with the previous two years, per region and citywide."""
    study = Study.open(spark, data)
    searches = study.searches(
        REGION, period=Period.ending(study.last_month, COMPARED_MONTHS)
    )
    counts = count_searches(searches, REGION, "month_start")
    counts = add_total_rows(counts, REGION, CITYWIDE, ["searches"])
    months = zero_fill_counts(counts, study.geography.regions_and_city, [REGION])
    years = compare_periods(
        months, "month_start", "searches", study.report_year, [REGION]
    )
    return years.withColumnsRenamed(
        {
            "current": "searches",
            "previous": "previous_searches",
            "earlier": "earlier_searches",
            "change": "annual_change",
        }
    )


def largest_change_since(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute "largest change since" statistics for the latest month and quarter."""
    months_by_grain = cross_join_levels(
        region_months(Study.open(spark, data)), grain=["month", "quarter"]
    )
    quarter_start = F.when(
        F.col("grain") == "quarter", period_start("month_start", "quarter")
    )
    start = F.coalesce(quarter_start, "month_start").alias("period_start")
    periods = sum_by(months_by_grain, [REGION, "grain", start], ["searches"])
    return series.find_largest_change_since(
        periods, "period_start", "searches", [REGION, "grain"]
    )


def long_run_series(spark: SparkSession, data: StudySource) -> DataFrame:
    """Combine historical annual totals and individual records into a single monthly series."""
    study = Study.open(spark, data)
    annual = sum_by(historical_totals(study), ["year_start"], ["searches"])
    months = splice_series(
        annual, city_months(study), "searches", FIRST_COMPLETE_MONTH, study.last_month
    )
    return series.index_to_first_period(months, "month_start", "searches").drop(
        "index_value"
    )


def weekly_region_counts(spark: SparkSession, data: StudySource) -> DataFrame:
    """Return weekly searches per region with the median across regions and a public event flag."""
    study = Study.open(spark, data)
    weeks = add_peer_median(
        region_weeks(study), "searches", "median_searches", ["week_start"]
    )
    events = event_calendar(study)
    return flag_calendar_periods(
        weeks, "week_start", "sunday_week", events, "event_date", [REGION], "event_week"
    )
