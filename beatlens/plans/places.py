"""Geographic analyses of searches: area rankings, concentration and deprivation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match, is_true
from beatlens.functions.ratios import Ratio
from beatlens.operators import concentration
from beatlens.operators.aggregation import sum_by, add_total_rows
from beatlens.operators.cleaning import override_category
from beatlens.operators.joins import join_dimension, zero_fill_counts, cross_join_levels
from beatlens.operators.peers import rank_areas
from beatlens.operators.periods import add_periods, average_per_unit
from beatlens.operators.ranking import is_highest, top_per_group
from beatlens.plans.disparity import get_region_population
from beatlens.plans.geography import BOROUGH, NEIGHBOURHOOD, REGION, WARD
from beatlens.plans.lookups import (
    borough_population,
    deprivation_ranks,
    count_recent_violence,
)
from beatlens.plans.records import COORDINATE_COLUMNS
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import ALL, CATEGORIES, CITYWIDE, SECTION_1, SECTION_60
from beatlens.runtime import run_concurrently, materialize

HIGHLIGHTED_BOROUGH_COUNT = 3
CITY_WARDS_LISTED, REGION_WARDS_LISTED = 20, 10
NOTABLE_DEPRIVED_SHARE = 0.55
NOTABLE_DEPRIVED_GAP = 0.03
DEPRIVED_COUNT_COLUMNS = ("searches", "deprived")
# Retaining 2 ** 14 hashes gives a standard error of 0.8%.
SKETCH_BITS = 14


def borough_league_table(spark: SparkSession, data: StudySource) -> DataFrame:
    """Rank boroughs by search count and by searches per 1,000 residents."""
    study = Study.open(spark, data)
    searches = study.year_searches(BOROUGH)
    population = sum_by(borough_population(study), ["borough_name"], ["people"])
    boroughs = join_dimension(study.geography.boroughs, population, ["borough_name"])
    ranked = average_per_unit(
        rank_areas(searches, boroughs, BOROUGH), "events", month=12
    )
    position = F.col("count_position")
    standing_rules = [
        (position <= HIGHLIGHTED_BOROUGH_COUNT, "top"),
        (position > F.col("peers") - HIGHLIGHTED_BOROUGH_COUNT, "bottom"),
    ]
    return ranked.select(
        BOROUGH,
        "borough_name",
        F.col("events").alias("searches"),
        "per_month",
        "people",
        F.col("rate").alias("search_rate"),
        "count_position",
        F.col("rank_highest").alias("rate_rank"),
        first_match(standing_rules).alias("standing"),
    )


def region_league_table(spark: SparkSession, data: StudySource) -> DataFrame:
    """Rank police regions by search count and by searches per 1,000 residents."""
    study = Study.open(spark, data)
    searches = study.year_searches(REGION)
    population = sum_by(get_region_population(study), [REGION], ["people"])
    regions = join_dimension(study.geography.regions, population, [REGION])
    return rank_areas(searches, regions, REGION).select(
        REGION,
        F.col("events").alias("searches"),
        "people",
        F.col("rate").alias("search_rate"),
        "count_position",
        F.col("rank_highest").alias("rate_rank"),
        F.col("rank_lowest").alias("rate_rank_lowest"),
        "peers",
    )


def top_wards(spark: SparkSession, data: StudySource) -> DataFrame:
    """Return the top 20 wards citywide and the top 10 per region by search count."""
    study = Study.open(spark, data)
    ranked = _rank_top_wards(study, count_searches(study.year_searches(WARD), WARD))
    return ranked.select(
        REGION, "count_position", WARD, "ward_name", "borough_name", "searches"
    )


def peak_ward_equivalence(spark: SparkSession, data: StudySource) -> DataFrame:
    """Count the boroughs, and low-volume wards combined, with fewer searches than the top ward."""
    study = Study.open(spark, data)
    counts = materialize(
        count_searches(study.year_searches(BOROUGH, WARD), BOROUGH, WARD)
    )
    borough_counts, ward_counts = (
        sum_by(counts, [area], ["searches"]).dropna() for area in (BOROUGH, WARD)
    )
    top_ranked = _rank_top_wards(study, ward_counts).filter("count_position = 1")
    peak_wards = top_ranked.select(REGION, WARD, "searches")
    comparison = concentration.compare_peaks_to_areas(
        peak_wards, ward_counts, borough_counts, BOROUGH, "searches"
    )
    return comparison.select(
        *peak_wards.columns,
        F.size("smaller_areas").alias("smaller_boroughs"),
        F.array_join("smaller_areas", ",").alias("smaller_borough_codes"),
        F.col("quiet_areas").cast("int").alias("quiet_wards"),
    )


def section60_borough_majority(spark: SparkSession, data: StudySource) -> DataFrame:
    """Flag the top boroughs accounting for half of all section 60 searches, and those with none."""
    study = Study.open(spark, data)
    boroughs = study.geography.boroughs.select(BOROUGH)
    return compute_section60_majority(study.year_searches(BOROUGH), boroughs)


def compute_section60_majority(searches: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Build the section 60 majority table, grouped by any additional columns of ``boroughs``."""
    keys = boroughs.columns
    by = boroughs.drop(BOROUGH).columns
    counts = count_searches(searches.filter(F.col("category") == SECTION_60), *keys)
    counts = zero_fill_counts(counts, boroughs, keys)
    return concentration.flag_majority_areas(counts, BOROUGH, "searches", by=by).select(
        *by,
        BOROUGH,
        "searches",
        F.col("position").cast("int").alias("count_position"),
        F.try_divide("searches", "total_value").alias("share"),
        "running_share",
        "in_majority",
        (F.col("searches") == 0).alias("unused"),
    )


def neighbourhood_concentration(spark: SparkSession, data: StudySource) -> DataFrame:
    """Rank city neighbourhoods by search count and flag where the cumulative share passes 50%."""
    study = Study.open(spark, data)
    searches, neighbourhoods = run_concurrently(
        spark,
        lambda: study.year_searches(NEIGHBOURHOOD),
        lambda: study.geography.city_neighbourhoods,
    )
    counts = zero_fill_counts(
        count_searches(searches, NEIGHBOURHOOD), neighbourhoods, [NEIGHBOURHOOD]
    )
    return concentration.flag_majority_areas(counts, NEIGHBOURHOOD, "searches").select(
        NEIGHBOURHOOD,
        "searches",
        F.col("position").cast("int").alias("count_position"),
        F.col("row_share").alias("area_share"),
        "running_share",
        F.col("tipping_point").alias("half_point"),
    )


def deprivation_share(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute the share of searches made in the most deprived half of neighbourhoods."""
    study = Study.open(spark, data)
    searches, ranks = run_concurrently(
        spark,
        lambda: study.year_searches(REGION, NEIGHBOURHOOD),
        lambda: deprivation_ranks(study),
    )
    counts = add_total_rows(
        count_deprived_searches(searches, ranks, REGION),
        REGION,
        CITYWIDE,
        DEPRIVED_COUNT_COLUMNS,
    )
    return compute_deprived_shares(counts, study.geography.regions_and_city)


def count_deprived_searches(
    searches: DataFrame, ranks: DataFrame, *by: str
) -> DataFrame:
    """Count geolocated ``searches`` and those in ``deprived`` areas, per search kind and overall."""
    geolocated = searches.dropna(subset=list(COORDINATE_COLUMNS))
    is_uncategorised_weapons = (F.col("object_group") == "weapons") & F.col(
        "category"
    ).isNull()
    classified = override_category(
        geolocated, "category", [(is_uncategorised_weapons, SECTION_1)], "search_kind"
    )
    keys = [*by, "search_kind"]
    counts = concentration.deprivation_share(
        count_searches(classified, *keys, NEIGHBOURHOOD),
        ranks,
        NEIGHBOURHOOD,
        "searches",
        by=keys,
    ).drop("share")
    return add_total_rows(counts, "search_kind", ALL, DEPRIVED_COUNT_COLUMNS)


def compute_deprived_shares(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``share`` and ``notable`` to ``count_deprived_searches`` output, per group and kind."""
    spine = cross_join_levels(groups, search_kind=[ALL, *CATEGORIES])
    share = Ratio("deprived", "searches")
    is_total = F.col("search_kind") == ALL
    overall_share = Ratio(
        *(F.max(count).over(Window.partitionBy(*groups.columns)) for count in share)
    )
    has_highest_share = is_highest(
        F.when(~is_total, share.value), ["search_kind"], groups.columns
    )
    is_notable = F.when(is_total, share.exceeds(NOTABLE_DEPRIVED_SHARE)).otherwise(
        has_highest_share & share.exceeds(NOTABLE_DEPRIVED_GAP, over=overall_share)
    )
    filled_counts = zero_fill_counts(counts, spine, spine.columns)
    return filled_counts.withColumns(
        {"share": share.value, "notable": is_true(is_notable)}
    )


def ward_searches_vs_violence(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare recent search and violent crime counts per ward to show where they diverge."""
    study = Study.open(spark, data)
    crimes, period = count_recent_violence(study)
    counts = (
        study.searches(WARD, period=period)
        .groupBy(WARD)
        .agg(
            F.count("*").alias("searches"),
            F.count_if(F.col("object_group") == "weapons").alias("weapons_searches"),
        )
    )
    ward_counts = zero_fill_counts(counts, study.geography.wards.select(WARD), [WARD])
    joined = join_dimension(ward_counts, sum_by(crimes, [WARD], ["crimes"]), [WARD])
    return joined.withColumn("searches_per_crime", F.try_divide("searches", "crimes"))


def approx_distinct_locations(spark: SparkSession, data: StudySource) -> DataFrame:
    """Estimate the number of distinct search locations per borough and year, with totals.

    Totals are merged from one bounded-size sketch per borough and year. Theta sketches are used
    because their merged estimate does not depend on row order.
    """
    searches = Study.open(spark, data).searches(BOROUGH).dropna(subset=[BOROUGH])
    year = F.year("month_start").cast("string").alias("search_year")
    # Spark sorts the input with this many sketches, so pre-aggregate by location to sort fewer rows.
    locations = count_searches(searches, BOROUGH, year, *COORDINATE_COLUMNS)
    sketches = locations.groupBy(BOROUGH, "search_year").agg(
        F.sum("searches").alias("searches"),
        F.theta_sketch_agg(F.xxhash64(*COORDINATE_COLUMNS), SKETCH_BITS).alias(
            "places"
        ),
    )
    totals = sketches.cube(BOROUGH, "search_year").agg(
        F.sum("searches").alias("searches"),
        F.theta_sketch_estimate(F.theta_union_agg("places", SKETCH_BITS)).alias(
            "locations"
        ),
    )
    return totals.fillna({BOROUGH: CITYWIDE, "search_year": ALL})


def approx_ward_week_quantiles(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute approximate quantiles of weekly ward search counts for each search category."""
    searches = Study.open(spark, data).searches(WARD).dropna(subset=["category", WARD])
    weekly = add_periods(searches, "searched_at", {"week_start": "week"})
    probabilities = {"q025": 0.025, "q500": 0.5, "q975": 0.975}
    quantiles = F.percentile_approx("searches", list(probabilities.values()))
    return (
        count_searches(weekly, "category", WARD, "week_start")
        .groupBy("category")
        .agg(
            F.count("*").alias("ward_weeks"),
            F.max("searches").alias("max_searches"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def _rank_top_wards(study: Study, counts: DataFrame) -> DataFrame:
    """Return the top wards citywide and per region, with their rank in ``count_position``."""
    geography = study.geography
    wards = join_dimension(
        counts, geography.with_region(geography.wards), [WARD], matched_only=True
    )
    exploded = wards.withColumn(REGION, F.explode(F.array(REGION, F.lit(CITYWIDE))))
    sort_order = [F.desc("searches"), WARD]
    ranked = top_per_group(
        exploded.dropna(subset=[REGION]),
        [REGION],
        sort_order,
        CITY_WARDS_LISTED,
        into="count_position",
    )
    is_within_limit = (F.col(REGION) == CITYWIDE) | (
        F.col("count_position") <= REGION_WARDS_LISTED
    )
    return ranked.filter(is_within_limit)
