"""Search shares and trends by object of search and legal power."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match
from beatlens.functions.dates import Period
from beatlens.operators.aggregation import (
    complete_counts,
    frequency_table,
    add_total_rows,
)
from beatlens.operators.cleaning import select_cohort
from beatlens.operators.joins import join_dimension, cross_join_levels
from beatlens.operators.peers import add_peer_range
from beatlens.operators.periods import fill_calendar
from beatlens.operators.ranking import order_levels, add_peer_ranks
from beatlens.operators.rates import add_share_of_total
from beatlens.operators.series import index_to_first_period, compute_average_growth
from beatlens.operators.smoothing import loess_smooth
from beatlens.operators.trends import fit_linear_trend, fit_share_trend
from beatlens.plans.geography import REGION
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import (
    CITYWIDE,
    FIRST_MONTH,
    MAIN_OBJECTS,
    RESIDUAL_OBJECTS,
    SECTION_60,
    WEAPONS_POWERS,
)
from beatlens.plans.volumes import FIRST_COMPLETE_MONTH
from beatlens.runtime import materialize, once

# Start month of the weapons series and of the regional charts for all objects.
FIRST_WEAPONS_MONTH = FIRST_REGIONAL_MONTH = date(2018, 6, 1)
NOTABLE_RANK = 2
NOTABLE_SHARE_GAP = 0.05


def weapons_searches(searches: DataFrame) -> DataFrame:
    """Filter to weapons searches under either power, excluding crossbows (separate legislation)."""
    return select_cohort(
        searches,
        include={"category": WEAPONS_POWERS},
        exclude={"object_of_search": ["crossbows"]},
    )


@once
def weapons_months(study: Study, *by: str) -> DataFrame:
    """Return monthly weapons search counts for each power, citywide or by region."""
    return _monthly_weapons_counts(study, FIRST_WEAPONS_MONTH, *by)


def force_and_type_shares(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute report-year search shares by police force and by search type (person or vehicle)."""
    breakdowns = ["police_force", "search_type"]
    counts = count_searches(Study.open(spark, data).year_searches(), *breakdowns)
    unpivoted = counts.unpivot("searches", breakdowns, "breakdown", "label")
    shares = frequency_table(
        unpivoted, "label", ["breakdown"], "searches", weight="searches"
    )
    return shares.drop("valid_share")


def object_shares(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute each object's share of report-year searches, one-in-N ratio and display order."""
    searches = Study.open(spark, data).year_searches()
    search_count = F.count("*").alias("searches")
    ordered = order_levels(
        searches, "object_group", search_count, last=RESIDUAL_OBJECTS
    )
    return add_share_of_total(ordered, "searches").select(
        "object_group", "searches", "share", "one_in", "display_order"
    )


def object_index_series(spark: SparkSession, data: StudySource) -> DataFrame:
    """Index monthly searches for each main object to the first month with complete records."""
    return _object_index(Study.open(spark, data), FIRST_COMPLETE_MONTH)


def regional_object_index_series(spark: SparkSession, data: StudySource) -> DataFrame:
    """Index monthly searches for each region and main object to a common base month."""
    return _object_index(Study.open(spark, data), FIRST_REGIONAL_MONTH, REGION)


def object_smooth_curves(spark: SparkSession, data: StudySource) -> DataFrame:
    """Fit a LOESS curve to the monthly search counts for each main object."""
    monthly_counts = _monthly_object_counts(Study.open(spark, data))
    chart_counts = monthly_counts.filter(F.col("month_start") >= FIRST_COMPLETE_MONTH)
    curves = loess_smooth(
        chart_counts, F.unix_date("month_start"), "searches", ["object_group"]
    )
    return curves.drop("band_low", "band_high")


def object_trends(spark: SparkSession, data: StudySource) -> DataFrame:
    """Fit a linear trend to report-year searches for each main object, by region and citywide."""
    study = Study.open(spark, data)
    keys = [REGION, "object_group"]
    month_number = study.report_year.month_number("month_start")
    trends = fit_linear_trend(
        _report_year_object_counts(study), month_number, "searches", keys
    )
    return trends.select(
        *keys, "slope", "intercept", "std_error", "p_value", "direction"
    )


def object_index_trends(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute each main object's slope relative to its first non-zero month, ranked by steepness."""
    study = Study.open(spark, data)
    keys = [REGION, "object_group"]
    year = study.report_year
    month_number = year.month_number("month_start")
    trends = fit_linear_trend(
        _report_year_object_counts(study),
        month_number,
        "searches",
        keys,
        base=F.min(F.when(F.col("searches") > 0, F.struct("month_start", "searches"))),
        tilt=F.sum(
            (2 * month_number - year.months - 1).cast("bigint") * F.col("searches")
        ),
    )
    # Divide the integer terms only once so rounding cannot break ties between equal slopes.
    slope = F.col("tilt") / (
        F.col("base.searches") * (year.months * (year.months**2 - 1) // 6)
    )
    steepness_window = Window.partitionBy(REGION).orderBy(
        F.abs(slope).desc(), "object_group"
    )
    return trends.select(
        *keys,
        F.col("base.month_start").alias("base_month"),
        F.col("base.searches").alias("base_searches"),
        slope.alias("index_slope"),
        "p_value",
        "direction",
        F.when(slope.isNotNull(), F.row_number().over(steepness_window)).alias(
            "steepness_position"
        ),
    )


def weapons_share_trend(spark: SparkSession, data: StudySource) -> DataFrame:
    """Test whether the share of weapons searches changed materially over the report year."""
    study = Study.open(spark, data)
    is_weapons_search = F.col("object_group") == "weapons"
    trend = fit_share_trend(
        study.year_searches(), "month_start", study.report_year, is_weapons_search
    )
    return trend.select(
        F.col("points").alias("months_used"),
        "slope",
        "annual_slope",
        "p_value",
        "verdict",
    )


def weapons_power_trends(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute the share, trend and median growth of weapons searches with and without suspicion."""
    return _power_trends(Study.open(spark, data))


def regional_weapons_power_trends(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute regional share, trend and growth of weapons searches with and without suspicion."""
    return _power_trends(Study.open(spark, data), REGION)


def object_peer_ranges(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare each region's search shares by object with the range across all other regions."""
    searches = Study.open(spark, data).year_searches(REGION).dropna(subset=[REGION])
    counts = complete_counts(searches, [REGION, "object_group"])
    shares = add_share_of_total(counts, "n", [REGION]).drop("n", "one_in")
    ranked = add_peer_ranks(
        add_peer_range(shares, "share", ["object_group"]), "share", ["object_group"]
    )
    is_extreme = F.least("rank_highest", "rank_lowest") <= NOTABLE_RANK
    is_specific_object = ~F.col("object_group").isin(*RESIDUAL_OBJECTS)
    return ranked.drop("peers").withColumn("notable", is_extreme & is_specific_object)


def section60_share_by_region(spark: SparkSession, data: StudySource) -> DataFrame:
    """Rank regions by their Section 60 (no reasonable suspicion) share of weapons searches."""
    searches = weapons_searches(Study.open(spark, data).year_searches(REGION))
    shares = (
        searches.dropna(subset=[REGION])
        .groupBy(REGION)
        .agg(
            F.count("*").alias("searches"),
            (F.count_if(F.col("category") == SECTION_60) / F.count("*")).alias("share"),
        )
        .withColumn("mean_share", F.avg("share").over(Window.partitionBy()))
    )
    rank = F.col("rank_highest")
    peer_count = F.col("peers")
    diff_from_mean = F.col("share") - F.col("mean_share")
    standing_rules = [
        (rank == 1, "highest"),
        (rank == 2, "second highest"),
        (rank == peer_count, "lowest"),
        (rank == peer_count - 1, "second lowest"),
        (diff_from_mean > NOTABLE_SHARE_GAP, "higher"),
        (diff_from_mean < -NOTABLE_SHARE_GAP, "lower"),
    ]
    return add_peer_ranks(shares, "share").select(
        *shares.columns,
        rank.alias("share_rank"),
        first_match(standing_rules, "similar").alias("standing"),
    )


def _monthly_object_counts(study: Study, *by: str) -> DataFrame:
    counts = count_searches(study.searches(*by), *by, "object_group", "month_start")
    groups = cross_join_levels(study.geography.scope(*by), object_group=MAIN_OBJECTS)
    return fill_calendar(
        counts, groups, "month_start", "month", FIRST_MONTH, study.last_month
    )


def _object_index(study: Study, first_month: date, *by: str) -> DataFrame:
    monthly_counts = materialize(_monthly_object_counts(study, *by))
    keys = [*by, "object_group"]
    display_order = order_levels(
        monthly_counts, "object_group", F.sum("searches").alias("total"), by=by
    )
    chart_counts = monthly_counts.filter(F.col("month_start") >= first_month)
    indexed = index_to_first_period(chart_counts, "month_start", "searches", keys)
    return join_dimension(indexed, display_order, keys).drop(
        "change_from_start", "total"
    )


def _report_year_object_counts(study: Study) -> DataFrame:
    """Return the report year's 12 monthly counts for each main object, by region and citywide."""
    counts = count_searches(
        study.year_searches(REGION), REGION, "object_group", "month_start"
    )
    return fill_calendar(
        add_total_rows(counts, REGION, CITYWIDE, ["searches"]),
        cross_join_levels(study.geography.regions_and_city, object_group=MAIN_OBJECTS),
        "month_start",
        "month",
        study.report_year.first_month,
        study.last_month,
    )


def _monthly_weapons_counts(study: Study, first_month: date, *by: str) -> DataFrame:
    searches = weapons_searches(
        study.searches(*by, period=Period(first_month, study.last_month))
    )
    counts = count_searches(searches, *by, "category", "month_start")
    groups = cross_join_levels(study.geography.scope(*by), category=WEAPONS_POWERS)
    return materialize(
        fill_calendar(
            counts, groups, "month_start", "month", first_month, study.last_month
        )
    )


def _power_trends(study: Study, *by: str) -> DataFrame:
    year, keys = study.report_year, [*by, "category"]
    preceding_month = year.shifted(-1).first_month
    monthly_counts = _monthly_weapons_counts(
        study, max(preceding_month, FIRST_WEAPONS_MONTH), *by
    )
    trends = fit_linear_trend(
        monthly_counts.filter(year.holds_day("month_start")),
        year.month_number("month_start"),
        "searches",
        keys,
        searches=F.sum("searches"),
    )
    growth = compute_average_growth(
        monthly_counts, "month_start", "searches", keys, last_n=year.months
    )
    return join_dimension(
        add_share_of_total(trends, "searches", by), growth, keys
    ).select(
        *keys,
        "searches",
        "share",
        "slope",
        "p_value",
        "direction",
        F.col("growth").alias("median_growth"),
    )
