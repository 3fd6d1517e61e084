"""Headline metrics for the annual, regional, quarterly and monthly report editions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.dates import Period, quarter_name
from beatlens.operators.aggregation import sum_by
from beatlens.operators.cleaning import look_up
from beatlens.operators.headlines import headline_counts, headline_metrics
from beatlens.operators.joins import (
    join_group_summary,
    join_dimension,
    build_level_table,
)
from beatlens.operators.periods import add_periods, average_per_unit, compare_periods
from beatlens.operators.ranking import top_k
from beatlens.operators.series import add_period_change, compute_average_growth
from beatlens.plans.geography import BOROUGH, NEIGHBOURHOOD, REGION
from beatlens.plans.study import Study
from beatlens.plans.terms import CITYWIDE
from beatlens.plans.volumes import (
    WEEKS_PER_QUARTER,
    WEEKS_PER_YEAR,
    city_months,
    region_months,
)
from beatlens.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    once,
)

METRIC_RENAMES = {
    "events": "searches",
    "top_category": "top_object",
    "top_share": "top_object_share",
    "miss_rate": "no_action_share",
}
TOP_OBJECT_COLUMNS = ("top_object", "top_object_share")
GROWTH_MONTHS = 24


def city_headlines(study: Study) -> DataFrame:
    """Return one row of citywide headline metrics for the report year."""
    year = study.report_year
    edition = quarter_name(study.last_month)
    searches = study.year_searches(NEIGHBOURHOOD).withColumn("edition", F.lit(edition))
    counts, monthly_counts, neighbourhoods = run_concurrently(
        study.spark,
        lambda: materialize(_aggregate_counts(searches, "edition")),
        lambda: city_months(study),
        lambda: study.geography.city_neighbourhoods,
    )
    change = compare_periods(monthly_counts, "month_start", "searches", year)
    direction = monthly_counts.filter(year.holds_day("month_start")).agg(
        _trend_direction(year)
    )

    metrics = _compute_metrics(
        counts, build_level_table(study.spark, edition=[edition]), neighbourhoods
    )
    metrics = average_per_unit(metrics, "searches", week=WEEKS_PER_YEAR)
    return join_group_summary(join_group_summary(metrics, change), direction).select(
        "edition",
        "searches",
        "per_week",
        F.col("change").alias("annual_change"),
        "change_class",
        "direction",
        *TOP_OBJECT_COLUMNS,
        "no_action_share",
        "concentration",
    )


def region_headlines(study: Study, report_names: Mapping[str, str]) -> DataFrame:
    """Return report-year metrics for each region in ``report_names``, with citywide comparisons."""
    counts, monthly_counts, region_neighbourhoods = run_concurrently(
        study.spark,
        lambda: materialize(
            _aggregate_counts(study.year_searches(REGION, NEIGHBOURHOOD), REGION)
        ),
        lambda: region_months(study),
        lambda: study.geography.neighbourhoods_meeting(REGION),
    )
    regions = build_level_table(study.spark, region_name=list(report_names))
    metrics = _compute_metrics(
        counts, regions, region_neighbourhoods.select(REGION, NEIGHBOURHOOD).distinct()
    )

    first_month = monthly_counts.agg(F.min("month_start")).first()[0]
    history = Period(first_month or study.last_month, study.last_month)
    changes = compare_periods(
        monthly_counts, "month_start", "searches", study.report_year, [REGION]
    )
    directions = monthly_counts.groupBy(REGION).agg(_trend_direction(history))
    metrics = join_dimension(
        join_dimension(metrics, changes, [REGION]), directions, [REGION]
    )

    city_change = changes.filter(F.col(REGION) == CITYWIDE).selectExpr(
        "change AS city_change"
    )
    city_no_action_share = counts.filter("NOT is_area").selectExpr(
        "try_divide(sum(known - hits), sum(known)) AS city_no_action_share"
    )
    metrics = join_group_summary(
        join_group_summary(metrics, city_change), city_no_action_share
    )
    return look_up(metrics, REGION, report_names, "report_name").select(
        REGION,
        "report_name",
        "searches",
        F.col("change").alias("annual_change"),
        F.col("city_change").alias("city_annual_change"),
        "direction",
        *TOP_OBJECT_COLUMNS,
        "no_action_share",
        "city_no_action_share",
        "concentration",
    )


def quarter_headlines(study: Study) -> DataFrame:
    """Return headline metrics for each calendar quarter, including those with no searches."""
    counts, history, neighbourhoods = _quarterly_counts(study)
    quarters = build_level_table(
        study.spark, quarter_start=list_quarter_starts(history)
    )
    metrics = _compute_metrics(counts, quarters, neighbourhoods)
    days_in_quarter = F.date_diff(F.add_months("quarter_start", 3), "quarter_start")
    metrics = average_per_unit(
        metrics, "searches", day=days_in_quarter, week=WEEKS_PER_QUARTER
    )
    return add_period_change(metrics, "quarter_start", "searches").select(
        "quarter_start",
        "searches",
        "per_day",
        "per_week",
        F.col("relative_change").alias("quarter_change"),
        *TOP_OBJECT_COLUMNS,
        "hit_rate",
        "concentration",
    )


def rolling_year_headlines(study: Study) -> DataFrame:
    """Return headline metrics for each rolling 12-month window ending at a calendar quarter end.

    Searches are aggregated once per quarter, then exploded into the four editions that cover it.
    """
    counts, history, neighbourhoods = _quarterly_counts(study)
    quarter_end_months = [
        month for month in history.month_starts()[11:] if month.month % 3 == 0
    ]
    editions = build_level_table(
        study.spark, edition=[quarter_name(month) for month in quarter_end_months]
    )
    edition_exprs = [
        edition_name_for_date(F.add_months("quarter_start", offset))
        for offset in (0, 3, 6, 9)
    ]
    counts = counts.withColumn("edition", F.explode(F.array(*edition_exprs)))
    metrics = _compute_metrics(counts, editions, neighbourhoods)
    return add_period_change(metrics, "edition", "searches", lag=4).select(
        "edition",
        "searches",
        F.col("relative_change").alias("annual_change"),
        *TOP_OBJECT_COLUMNS,
        "no_action_share",
        "concentration",
    )


def month_headlines(study: Study) -> DataFrame:
    """Return one row of headline metrics for the latest month."""

    def compute_counts() -> DataFrame:
        searches = study.last_month_searches(BOROUGH, NEIGHBOURHOOD)
        return materialize(_aggregate_counts(searches, "month_start", BOROUGH))

    counts, monthly_counts, neighbourhoods = run_concurrently(
        study.spark,
        compute_counts,
        lambda: city_months(study),
        lambda: study.geography.city_neighbourhoods,
    )
    changes = add_period_change(monthly_counts, "month_start", "searches").drop(
        "searches"
    )
    growth = compute_average_growth(
        monthly_counts, "month_start", "searches", (), GROWTH_MONTHS, "mean"
    )
    borough_totals = sum_by(
        counts.filter("NOT is_area"), [BOROUGH], ["events"]
    ).dropna()
    top_borough = top_k(borough_totals, "events", BOROUGH, 1)

    month = build_level_table(study.spark, month_start=[study.last_month])
    metrics = join_dimension(
        _compute_metrics(counts, month, neighbourhoods), changes, ["month_start"]
    )
    return join_group_summary(join_group_summary(metrics, growth), top_borough).select(
        "month_start",
        "searches",
        F.col("relative_change").alias("month_change"),
        F.col("growth").alias("mean_growth"),
        *TOP_OBJECT_COLUMNS,
        "hit_rate",
        F.col(BOROUGH).alias("top_borough_code"),
        "concentration",
    )


def list_quarter_starts(period: Period) -> list[date]:
    """Return the sorted start dates of the calendar quarters that overlap a period."""
    return sorted(
        {Period.quarter_of(month).first_month for month in period.month_starts()}
    )


def edition_name_for_date(date_col: Column) -> Column:
    """Return the name of the edition ending in the date's quarter, e.g. ``2022_q1``."""
    return F.concat(F.year(date_col), F.lit("_q"), F.quarter(date_col))


def _aggregate_counts(
    searches: DataFrame, *by: str, **extra_aggregates: Column
) -> DataFrame:
    return headline_counts(
        searches, "hit", "object_group", NEIGHBOURHOOD, by, **extra_aggregates
    )


def _compute_metrics(
    counts: DataFrame, groups: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    metrics = headline_metrics(
        counts, groups, "object_group", neighbourhoods, NEIGHBOURHOOD
    )
    return metrics.withColumnsRenamed(METRIC_RENAMES)


@once
def _quarterly_counts(study: Study) -> tuple[DataFrame, Period, DataFrame]:
    """Return counts by ``quarter_start``, the period they cover, and the city's neighbourhoods."""

    def compute_counts() -> tuple[DataFrame, dict]:
        searches = study.searches(NEIGHBOURHOOD)
        quarterly = add_periods(searches, "searched_at", {"quarter_start": "quarter"})
        counts = _aggregate_counts(
            quarterly, "quarter_start", first=F.min("month_start")
        )
        return materialize_with_metrics(counts, first=F.min("first"))

    (counts, observed_metrics), neighbourhoods = run_concurrently(
        study.spark, compute_counts, lambda: study.geography.city_neighbourhoods
    )
    return (
        counts,
        Period(observed_metrics["first"] or study.last_month, study.last_month),
        neighbourhoods,
    )


def _trend_direction(period: Period) -> Column:
    """Classify monthly searches by the sign of their least-squares slope, in integer arithmetic."""
    centred_month = (2 * period.month_number("month_start") - period.months - 1).cast(
        "bigint"
    )
    is_increasing = F.sum(centred_month * F.col("searches")) > 0
    return F.when(is_increasing, "increased").otherwise("decreased").alias("direction")
