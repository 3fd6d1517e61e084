"""Search outcome and hit rate analyses. A *hit* is a search that ends in any formal action."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.dates import Period, utc_midnight
from beatlens.functions.ratios import Ratio
from beatlens.operators import models, outcomes
from beatlens.operators.aggregation import (
    sum_by,
    summarize,
    suppress_small_cells,
    add_total_rows,
)
from beatlens.operators.cleaning import select_cohort
from beatlens.operators.joins import (
    join_dimension,
    zero_fill_counts,
    build_level_table,
    union_tables,
    cross_join_levels,
)
from beatlens.operators.outcomes import (
    HIT_COUNT_COLUMNS,
    hit_counts,
    hit_rate,
    with_hit_rate,
)
from beatlens.operators.peers import compare_to_benchmark
from beatlens.operators.periods import fill_calendar
from beatlens.operators.ranking import rank_within_group
from beatlens.operators.rates import add_share_of_total
from beatlens.operators.series import add_moving_average
from beatlens.operators.smoothing import loess_smooth
from beatlens.operators.trends import compare_baseline_to_recent, fit_linear_trend
from beatlens.plans.disparity import filter_cohort
from beatlens.plans.geography import REGION
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import (
    ALL,
    BASELINE_ETHNIC_GROUP,
    CATEGORIES,
    CITYWIDE,
    MINORITY_GROUPS,
    STRATA,
    WEAPONS_POWERS,
)
from beatlens.runtime import materialize, materialize_with_metrics

FIRST_HIT_RATE_MONTH = date(2018, 4, 1)
BASELINE_YEAR = Period(date(2018, 1, 1), date(2018, 12, 1))
RECENT_MONTHS, TESTED_MONTHS = 6, 25

# Formal outcomes compared across search categories. Cautions and drugs warnings are excluded.
FIXED_PENALTY = "fixed penalty"
FORMAL_OUTCOMES = (
    "arrest",
    "charged by post",
    FIXED_PENALTY,
    "community/local resolution",
)
WEAPON_CATEGORIES = ("firearms", *WEAPONS_POWERS)


def hit_rates_by_category(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute the hit rate per search category, ranked by median monthly rate."""
    counts = hit_counts(
        Study.open(spark, data).year_searches(), "hit", ["category", "month_start"]
    )
    monthly = zero_fill_counts(
        add_total_rows(counts, "category", ALL, HIT_COUNT_COLUMNS),
        build_level_table(spark, category=[*CATEGORIES, ALL]),
        ["category"],
    )
    aggregations = {name: ("sum", name) for name in HIT_COUNT_COLUMNS}
    aggregations["median_monthly_rate"] = ("median", "hit_rate")
    annual = summarize(with_hit_rate(monthly), ["category"], aggregations)
    median_rate = F.when(F.col("category") != ALL, F.col("median_monthly_rate"))
    return with_hit_rate(with_hit_rate(annual), "negative", "hit_rate_of_all").select(
        "category",
        F.col("events").alias("searches"),
        "known",
        "hits",
        "hit_rate",
        "hit_rate_of_all",
        "median_monthly_rate",
        rank_within_group(median_rate).alias("rate_rank"),
    )


def monthly_hit_rate_series(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute monthly hits as a share of all searches, by region and citywide."""
    study = Study.open(spark, data)
    counts = hit_counts(study.searches(REGION), "hit", [REGION, "month_start"])
    counts, metrics = materialize_with_metrics(
        add_total_rows(counts, REGION, CITYWIDE, HIT_COUNT_COLUMNS),
        first=F.min("month_start"),
    )
    regions = study.geography.regions_and_city
    monthly = fill_calendar(
        counts, regions, "month_start", "month", metrics["first"], study.last_month
    )
    return (
        with_hit_rate(monthly, "negative")
        .drop("known")
        .withColumnRenamed("events", "searches")
    )


def regional_hit_rate_ranking(spark: SparkSession, data: StudySource) -> DataFrame:
    """Rank each region's categories by median monthly hit rate and compare with the city rate."""
    study = Study.open(spark, data)
    keys = [REGION, "category"]
    monthly = materialize(
        hit_counts(study.year_searches(REGION), "hit", [*keys, "month_start"])
    )
    spine = cross_join_levels(study.geography.regions, category=CATEGORIES)
    city_counts = sum_by(monthly, ["category"], HIT_COUNT_COLUMNS)
    city_counts = city_counts.selectExpr("category", "hits AS part", "known AS whole")
    median_rate = Ratio("part", "whole")
    is_city = F.col(REGION).isNull()
    combined = union_tables(
        join_dimension(spine, outcomes.median_hit_rate(monthly, keys), keys),
        city_counts,
    )
    peer_rates = F.collect_list(F.struct(*median_rate)).over(Window.partitionBy(REGION))
    higher_rates = F.filter(
        "rivals", lambda peer: Ratio(peer.part, peer.whole).exceeds(0, over=median_rate)
    )
    return (
        compare_to_benchmark(combined, median_rate, is_city, ["category"])
        .filter(~is_city)
        .withColumn("rivals", peer_rates)
        .select(
            *keys,
            F.zeroifnull("rates").alias("months_used"),
            median_rate.value.alias("median_monthly_rate"),
            F.when(F.col("rates") > 0, F.size(higher_rates) + 1).alias("rate_rank"),
            F.col("benchmark").alias("city_hit_rate"),
            "comparison",
        )
    )


def hit_rate_trends(spark: SparkSession, data: StudySource) -> DataFrame:
    """Fit a linear hit rate trend over the report year for each search category."""
    return _hit_rate_trends(Study.open(spark, data))


def regional_hit_rate_trends(spark: SparkSession, data: StudySource) -> DataFrame:
    """Fit a linear hit rate trend over the report year for each region and search category."""
    return _hit_rate_trends(Study.open(spark, data), REGION)


def hit_rate_smooth_curves(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute each category's monthly hit rate over the full history, with a LOESS fit."""
    cohort = select_cohort(
        Study.open(spark, data).searches(), not_null=["category", "hit"]
    )
    monthly = hit_rate(cohort, "hit", ["category", "month_start"]).drop("events")
    curves = loess_smooth(monthly, F.unix_date("month_start"), "hit_rate", ["category"])
    return curves.drop("band_low", "band_high")


def hit_rate_moving_average(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute the six-month moving average hit rate per category, by region and citywide."""
    study = Study.open(spark, data)
    keys = [REGION, "category"]
    is_in_period = F.col("searched_at") >= utc_midnight(FIRST_HIT_RATE_MONTH)
    counts = hit_counts(
        study.searches(REGION).filter(is_in_period), "hit", [*keys, "month_start"]
    )
    series = fill_calendar(
        add_total_rows(counts, REGION, CITYWIDE, HIT_COUNT_COLUMNS).drop("events"),
        cross_join_levels(study.geography.regions_and_city, category=CATEGORIES),
        "month_start",
        "month",
        FIRST_HIT_RATE_MONTH,
        study.last_month,
    )
    return add_moving_average(
        with_hit_rate(series), "month_start", "hit_rate", "moving_average", keys
    )


def hit_rate_baseline_vs_recent(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare the last six months' hit rate with 2018 and test if the trend supports the change."""
    study = Study.open(spark, data)
    monthly = hit_rate(study.searches(), "hit", ["month_start"], unknown="negative")
    recent_period, trend_period = (
        Period.ending(study.last_month, n) for n in (RECENT_MONTHS, TESTED_MONTHS)
    )
    comparison = compare_baseline_to_recent(
        monthly, "month_start", "hit_rate", BASELINE_YEAR, recent_period, trend_period
    )
    return comparison.select(
        F.col("baseline").alias("baseline_rate"),
        F.col("recent").alias("recent_rate"),
        "slope",
        "p_value",
        "direction",
        "reportable",
    )


def outcome_mix(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute formal outcome shares per category, and where the most common one is used most."""
    return _outcome_mix(Study.open(spark, data))


def regional_outcome_mix(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute formal outcome shares per region and search category."""
    return _outcome_mix(Study.open(spark, data), REGION)


def implausible_outcomes(spark: SparkSession, data: StudySource) -> DataFrame:
    """Report where weapons searches end in a fixed penalty, which no weapons offence carries."""
    searches = Study.open(spark, data).year_searches(REGION)
    cohort = select_cohort(searches, include={"outcome": FORMAL_OUTCOMES})
    keys = [REGION, "category"]
    counts = add_total_rows(
        count_searches(cohort, *keys, "outcome"), REGION, CITYWIDE, ["searches"]
    )
    distribution = add_share_of_total(counts, "searches", keys).withColumn(
        "formal_outcomes", F.sum("searches").over(Window.partitionBy(*keys))
    )
    implausible_pairs = build_level_table(
        spark, category=WEAPON_CATEGORIES, outcome=[FIXED_PENALTY]
    )
    return outcomes.find_implausible_pairs(
        distribution, implausible_pairs, "searches"
    ).select(*keys, F.col("searches").alias("penalties"), "formal_outcomes", "share")


def hit_rates_by_ethnicity(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute hit rates by ethnic group and search category, suppressing cells with few hits."""
    searches = Study.open(spark, data).year_searches(REGION)
    cohort = select_cohort(searches, not_null=["category", "hit", "ethnic_group"])
    counts = hit_counts(cohort, "hit", [REGION, "category", "ethnic_group"])
    rates = with_hit_rate(
        add_total_rows(counts, REGION, CITYWIDE, HIT_COUNT_COLUMNS)
    ).drop("events")
    return suppress_small_cells(rates, "hits", by=[REGION, "category"])


def outcome_gap_model(spark: SparkSession, data: StudySource) -> DataFrame:
    """Test whether hit rates for Asian and Black people differ from those for White people."""
    return _outcome_gaps(Study.open(spark, data), ["Asian", "Black"]).drop("known")


def regional_outcome_gap_model(spark: SparkSession, data: StudySource) -> DataFrame:
    """Test hit rates for Asian, Black and Mixed people against White people's, by region."""
    return _outcome_gaps(Study.open(spark, data), MINORITY_GROUPS, REGION)


def outcome_odds_model(spark: SparkSession, data: StudySource) -> DataFrame:
    """Estimate odds ratios of a hit by ethnic group, adjusted for sex, age and search category."""
    factors = {**STRATA, "category": CATEGORIES}
    estimates = models.fit_logistic_model(
        filter_cohort(Study.open(spark, data).searches()), "hit", factors
    )
    terms = join_dimension(
        build_level_table(spark, term=list(models.model_terms(factors))),
        estimates,
        ["term"],
    )
    return terms.fillna(0, ["events", "hits"]).withColumnRenamed("events", "searches")


def region_benchmarks(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare each region's hit rate with the citywide rate, overall and per search category."""
    study = Study.open(spark, data)
    keys = [REGION, "category"]
    counts = hit_counts(
        study.year_searches(REGION).dropna(subset=["category"]), "hit", keys
    )
    counts = add_total_rows(counts, "category", ALL, HIT_COUNT_COLUMNS)
    counts = add_total_rows(counts, REGION, CITYWIDE, HIT_COUNT_COLUMNS)
    spine = cross_join_levels(
        study.geography.regions_and_city, category=[*CATEGORIES, ALL]
    )
    rate = Ratio("hits", "known")
    is_city = F.col(REGION) == CITYWIDE
    comparison = compare_to_benchmark(
        zero_fill_counts(counts, spine, keys), rate, is_city, ["category"]
    )
    return comparison.filter(~is_city).select(
        *keys,
        "known",
        rate.value.alias("hit_rate"),
        F.col("benchmark").alias("city_hit_rate"),
        "comparison",
    )


def weekly_volume_hit_rates(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute weekly search counts and hit rates per category, excluding outlier weeks."""
    searches = Study.open(spark, data).searches().dropna(subset=["category"])
    weekly = outcomes.weekly_hit_rates(searches, "searched_at", "hit", ["category"])
    return weekly.drop("known").withColumnRenamed("events", "searches")


def volume_yield_curve(spark: SparkSession, data: StudySource) -> DataFrame:
    """Fit a curve of hit rate against weekly search volume, with a confidence band."""
    searches = Study.open(spark, data).searches().dropna(subset=["category"])
    curve = outcomes.volume_hit_rate_curve(searches, "searched_at", "hit", ["category"])
    return curve.withColumnsRenamed({"events": "searches", "smooth": "fitted"})


def _hit_rate_trends(study: Study, *by: str) -> DataFrame:
    keys = [*by, "category"]
    monthly = hit_rate(study.year_searches(*by), "hit", [*keys, "month_start"])
    monthly = join_dimension(
        cross_join_levels(study.geography.scope(*by), category=CATEGORIES),
        monthly,
        keys,
    )
    month_number = study.report_year.month_number("month_start")
    return fit_linear_trend(monthly, month_number, "hit_rate", keys).select(
        *keys,
        F.col("points").alias("months_used"),
        "slope",
        "std_error",
        "p_value",
        "direction",
    )


def _outcome_mix(study: Study, *by: str) -> DataFrame:
    spine = cross_join_levels(
        study.geography.scope(*by), category=CATEGORIES, outcome=FORMAL_OUTCOMES
    )
    distribution = outcomes.outcome_distribution(
        study.year_searches(*by).filter("hit"), "category", "outcome", spine
    )
    return distribution.withColumnRenamed("n", "searches")


def _outcome_gaps(study: Study, ethnic_groups: Sequence[str], *by: str) -> DataFrame:
    """Compute contrasts per area and category; ``varies`` flags areas where most are significant."""
    searches = study.year_searches(*by)
    keys = [*by, "category"]
    gaps = models.fit_outcome_gap_model(
        searches, "hit", "ethnic_group", BASELINE_ETHNIC_GROUP, keys
    )
    spine = cross_join_levels(
        study.geography.scope(*by), category=CATEGORIES, ethnic_group=ethnic_groups
    )
    contrasts = join_dimension(spine, gaps, spine.columns).fillna(
        {"known": 0, "significant": False}
    )
    area_window = Window.partitionBy(*by)
    is_majority_significant = 2 * F.count_if("significant").over(area_window) > F.count(
        "*"
    ).over(area_window)
    return contrasts.withColumn("varies", is_majority_significant)
