"""Monthly and weekly anomaly detection jobs, adjusted for seasonality and trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match, is_true
from beatlens.functions.dates import Period
from beatlens.operators import smoothing
from beatlens.operators.aggregation import sum_by
from beatlens.operators.joins import join_dimension, union_tables, cross_join_levels
from beatlens.operators.periods import fill_calendar
from beatlens.operators.series import compute_average_growth
from beatlens.plans.geography import REGION
from beatlens.plans.objects import (
    FIRST_REGIONAL_MONTH,
    weapons_months,
    weapons_searches,
)
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import MAIN_OBJECTS, WEAPONS_POWERS
from beatlens.plans.volumes import monthly_search_series, region_months, region_weeks
from beatlens.runtime import materialize

MONTHS_PER_CYCLE = 12
WEEKS_PER_CYCLE = 13
WEEKS_PER_TREND = 53
GROWTH_MONTHS = 24
MIN_TREND_STRENGTH = 0.5


def monthly_anomalies(spark: SparkSession, data: StudySource) -> DataFrame:
    """Detect anomalies in monthly search counts, per region and citywide."""
    monthly_counts = region_months(Study.open(spark, data)).withColumnRenamed(
        "searches", "observed"
    )
    return smoothing.detect_anomalies(
        monthly_counts, "month_start", "observed", MONTHS_PER_CYCLE, [REGION]
    )


def weekly_region_anomalies(spark: SparkSession, data: StudySource) -> DataFrame:
    """Detect anomalies in weekly search counts per region."""
    weekly_counts = region_weeks(Study.open(spark, data)).withColumnRenamed(
        "searches", "observed"
    )
    return smoothing.detect_anomalies(
        weekly_counts,
        "week_start",
        "observed",
        WEEKS_PER_CYCLE,
        [REGION],
        WEEKS_PER_TREND,
    )


def trend_features(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute each region's long-term trend and whether its latest annual change follows it."""
    study = Study.open(spark, data)
    monthly_counts = region_months(study)
    components = smoothing.decompose(
        monthly_counts, "month_start", "searches", MONTHS_PER_CYCLE, [REGION]
    )
    features = smoothing.compute_trend_features(components, "month_start", [REGION])
    latest = monthly_search_series(spark, study).filter(
        F.col("month_start") == study.last_month
    )
    growth = compute_average_growth(
        monthly_counts, "month_start", "searches", [REGION], GROWTH_MONTHS
    )

    has_trend = F.col("trend_strength") > MIN_TREND_STRENGTH
    follows_trend = F.col("rolling_difference") * F.col("linearity") > 0
    verdict_cases = [(has_trend & follows_trend, "consistent"), (has_trend, "contrary")]
    return join_dimension(
        join_dimension(features, latest, [REGION]), growth, [REGION]
    ).select(
        *features.columns,
        F.col("rolling_difference").alias("annual_difference"),
        F.col("growth").alias("median_growth"),
        (12 * F.col("growth")).alias("annual_growth"),
        first_match(verdict_cases, "no trend").alias("verdict"),
    )


def weapons_anomaly_summary(spark: SparkSession, data: StudySource) -> DataFrame:
    """Detect anomalies in monthly weapons searches per legal power and rank the largest spikes."""
    return _detect_weapons_anomalies(Study.open(spark, data))


def regional_weapons_anomalies(spark: SparkSession, data: StudySource) -> DataFrame:
    """Detect anomalies in monthly weapons searches per region and legal power."""
    return _detect_weapons_anomalies(Study.open(spark, data), REGION)


def weapons_curves_without_anomalies(
    spark: SparkSession, data: StudySource
) -> DataFrame:
    """Fit a LOESS curve to monthly weapons searches per legal power, excluding high anomalies."""
    monthly_counts = weapons_anomaly_summary(spark, data).select(
        "category",
        "month_start",
        "observed",
        (F.col("anomaly_kind") == "high").alias("left_out"),
    )
    inlier_value = F.when(~F.col("left_out"), F.col("observed"))
    curves = smoothing.loess_smooth(
        monthly_counts, F.unix_date("month_start"), inlier_value, ["category"]
    )
    return curves.drop("band_low", "band_high")


def regional_smooth_curves(spark: SparkSession, data: StudySource) -> DataFrame:
    """Fit regional LOESS curves for the main search objects and each weapons power.

    Anomalous months are excluded from the weapons curves only.
    """
    study = Study.open(spark, data)
    period = Period(FIRST_REGIONAL_MONTH, study.last_month)
    keys = [REGION, "series_name"]
    category_cols = "object_group", "category", "object_of_search"
    searches = study.searches(REGION, period=period)
    counts = materialize(
        count_searches(searches, REGION, *category_cols, "month_start")
    )

    def build_monthly_series(
        counts: DataFrame, series_col: str, series_names: tuple[str, ...]
    ) -> DataFrame:
        renamed_df = counts.withColumnRenamed(series_col, "series_name")
        return fill_calendar(
            sum_by(renamed_df, [*keys, "month_start"], ["searches"]),
            cross_join_levels(study.geography.regions, series_name=series_names),
            "month_start",
            "month",
            period.first_month,
            period.last_month,
        )

    weapons = build_monthly_series(weapons_searches(counts), "category", WEAPONS_POWERS)
    weapons = smoothing.detect_anomalies(
        weapons, "month_start", "searches", MONTHS_PER_CYCLE, keys
    )
    series = union_tables(
        build_monthly_series(counts, "object_group", MAIN_OBJECTS), weapons
    ).select(
        *keys,
        "month_start",
        "searches",
        "remainder",
        is_true("anomaly").alias("left_out"),
    )
    inlier_value = F.when(~F.col("left_out"), F.col("searches"))
    curves = smoothing.loess_smooth(
        series, F.unix_date("month_start"), inlier_value, keys
    )
    return curves.drop("band_low", "band_high")


def _detect_weapons_anomalies(study: Study, *by: str) -> DataFrame:
    monthly_counts = weapons_months(study, *by).withColumnRenamed(
        "searches", "observed"
    )
    series_cols = ("month_start", "observed")
    keys = [*by, "category"]
    flagged_df = smoothing.detect_anomalies(
        monthly_counts, *series_cols, MONTHS_PER_CYCLE, keys
    )
    current_quarter = Period.quarter_of(study.last_month)
    return smoothing.summarize_anomalies(
        flagged_df, *series_cols, current_quarter, keys
    ).select(
        *keys,
        *series_cols,
        "timing",
        "remainder",
        "anomaly_kind",
        "spike_rank",
        "top_spike",
    )
