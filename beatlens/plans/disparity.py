"""Demographic profiles of people searched, and search rates relative to the resident population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.ratios import Ratio
from beatlens.functions.text import leading_letters, format_word_list
from beatlens.operators import models, rates
from beatlens.operators.aggregation import (
    crosstab,
    frequency_table,
    rollup_areas,
    sum_by,
    add_total_rows,
)
from beatlens.operators.cleaning import (
    recode,
    override_category,
    select_cohort,
    split_hierarchy,
)
from beatlens.operators.joins import (
    join_dimension,
    zero_fill_counts,
    build_level_table,
    union_tables,
    cross_join_levels,
)
from beatlens.operators.peers import compare_to_benchmark
from beatlens.operators.ranking import is_highest, rank_within_group
from beatlens.plans.geography import REGION
from beatlens.plans.lookups import borough_population, city_population
from beatlens.plans.study import StudySource, Study, count_searches
from beatlens.plans.terms import (
    BASELINE_ETHNIC_GROUP,
    CATEGORIES,
    CITYWIDE,
    MINORITY_GROUPS,
    STRATA,
)
from beatlens.runtime import run_concurrently

ETHNICITY_NOT_STATED = "Other ethnic group - Not stated"
AGE_GROUPS = ("under_18", "aged_18_24", "over_24")
CHILD_SHARE_GRADES = {0.02: "{}"}
# Combined labels for consecutive age bands.
MERGED_AGE_LABELS = {
    "10-17, 18-24 and 25-34": "under 35",
    "10-17 and 18-24": "under 25",
    "18-24 and 25-34": "18-34",
}
RATE_COLUMN_RENAMES = {"events": "searches", "rate": "search_rate"}


def filter_person_searches(searches: DataFrame) -> DataFrame:
    """Drop vehicle-only searches and rename ``gender`` to ``sex`` to match the population tables."""
    person_searches = select_cohort(
        searches, exclude={"search_type": ["Vehicle search"]}
    )
    return person_searches.withColumnRenamed("gender", "sex")


def filter_cohort(searches: DataFrame) -> DataFrame:
    """Return the person searches that fall into one of the demographic strata."""
    return select_cohort(filter_person_searches(searches), include=STRATA)


def get_region_population(study: Study) -> DataFrame:
    """Roll up population by region. The lookup's citywide row preserves the published total."""
    region_lookup = study.geography.borough_regions
    return rollup_areas(
        borough_population(study), region_lookup, "borough_name", REGION, ["people"]
    )


def demographic_profile(spark: SparkSession, data: StudySource) -> DataFrame:
    """Break down the year's person searches by gender, by age and by self-defined ethnicity."""
    return build_demographic_profile(Study.open(spark, data).year_searches())


def regional_demographic_profile(spark: SparkSession, data: StudySource) -> DataFrame:
    """Break down each region's person searches by gender, by age and by self-defined ethnicity."""
    return build_demographic_profile(
        Study.open(spark, data).year_searches(REGION), REGION
    )


def region_age_crosstab(spark: SparkSession, data: StudySource) -> DataFrame:
    """Cross-tabulate person searches by region and age group, with each region's under-18 share."""
    study = Study.open(spark, data)
    person_searches = filter_person_searches(study.year_searches(REGION)).dropna(
        subset=["age_range"]
    )
    children, young_adults, older_adults = AGE_GROUPS
    age = F.col("age_range")
    age_group = F.when(age.isin("under 10", "10-17"), children).when(
        age == "18-24", young_adults
    )
    binned_df = person_searches.withColumn(
        "age_group", age_group.otherwise(older_adults)
    )
    counts = crosstab(binned_df, REGION, "age_group", AGE_GROUPS, total_label=CITYWIDE)
    counts = zero_fill_counts(counts, study.geography.regions_and_city, [REGION])

    share = Ratio(children, "total")
    is_city = F.col(REGION) == CITYWIDE
    return compare_to_benchmark(
        counts, share, is_city, (), CHILD_SHARE_GRADES, "similar"
    ).select(
        REGION,
        *AGE_GROUPS,
        F.col("total").alias("searches"),
        share.value.alias("under_18_share"),
        rank_within_group(F.when(~is_city, share.value)).alias("share_rank"),
        F.col("comparison").alias("versus_city"),
    )


def disparity_rates(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare searches per 1,000 residents by sex, age and ethnic group to the overall rate."""
    return compare_to_overall_rate(_city_rates(Study.open(spark, data)))


def compare_to_overall_rate(rates_df: DataFrame, *by: str) -> DataFrame:
    """Compare each stratum's rate to the pooled rate of its group."""
    return rates.compare_to_overall(rates_df, by).withColumnsRenamed(
        RATE_COLUMN_RENAMES
    )


def disparity_by_category(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute search rate disparities within each of the five main search categories."""
    return compare_to_category_rate(
        _city_rates(Study.open(spark, data), category=CATEGORIES)
    )


def compare_to_category_rate(rates_df: DataFrame, *by: str) -> DataFrame:
    """Compare each stratum's rate to the pooled rate of its group and search category."""
    comparison = rates.compare_to_overall(rates_df, [*by, "category"]).drop(
        "above_overall"
    )
    return comparison.withColumnsRenamed(
        {**RATE_COLUMN_RENAMES, "overall_rate": "category_rate"}
    )


def disparity_to_reference_group(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare each minority group's rate to that of White residents of the same age and sex."""
    rates_df = _city_rates(Study.open(spark, data)).drop("events", "people")
    comparison = rates.compare_to_reference(
        rates_df, "ethnic_group", BASELINE_ETHNIC_GROUP, within=["sex", "age_range"]
    )
    minority_rates = comparison.filter(F.col("ethnic_group") != BASELINE_ETHNIC_GROUP)
    return minority_rates.withColumn(
        "ratio_rank", rank_within_group("rate_ratio")
    ).withColumnsRenamed(RATE_COLUMN_RENAMES)


def detailed_ethnicity_rates(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compare each detailed ethnicity's rate to its broad group's, which can mask differences."""
    study = Study.open(spark, data)
    ethnicity_col = "self_defined_ethnicity"
    cohort_filter = {name: STRATA[name] for name in ("sex", "age_range")}
    population = select_cohort(city_population(study), include=cohort_filter)
    rates_df = rates.compute_population_rates(
        filter_person_searches(study.year_searches()),
        population,
        [*cohort_filter, ethnicity_col],
        report_by=[ethnicity_col],
    )
    labelled_rates = split_hierarchy(
        rates_df, ethnicity_col, into=("group", "ethnicity", "ethnic_group")
    )
    return rates.compare_to_overall(labelled_rates, ["ethnic_group"]).select(
        "ethnic_group",
        "ethnicity",
        F.col("events").alias("searches"),
        "people",
        F.col("rate").alias("search_rate"),
        F.col("overall_rate").alias("group_rate"),
        "relative_rate",
    )


def regional_disparity_rates(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute search rates by sex, age and ethnic group, per region and across all regions."""
    study = Study.open(spark, data)
    keys = [REGION, *STRATA]
    counts = count_searches(
        filter_cohort(study.year_searches(REGION)).dropna(subset=[REGION]), *keys
    )
    population = _population_by_stratum(
        get_region_population(study), study.geography.regions_and_city
    )
    rates_df = rates.compute_population_rates(
        add_total_rows(counts, REGION, CITYWIDE, ["searches"]),
        population,
        keys,
        weight="searches",
    )
    comparison = rates.compare_to_overall(rates_df, [REGION]).drop("above_overall")
    return comparison.withColumnsRenamed(RATE_COLUMN_RENAMES)


def regional_disparity_by_category(spark: SparkSession, data: StudySource) -> DataFrame:
    """Compute search rates per region and category, flagging the stratum with the highest rate."""
    rates_df = _region_and_city_rates(Study.open(spark, data), category=CATEGORIES)
    by = [REGION, "category"]
    comparison = rates.compare_to_overall(
        rates_df.filter(F.col(REGION) != CITYWIDE), by
    )
    positive_rate = F.when(F.col("rate") > 0, F.col("rate"))
    flagged_df = comparison.withColumn(
        "top_group", is_highest(positive_rate, list(STRATA), by)
    )
    return flagged_df.drop("overall_rate", "above_overall").withColumnsRenamed(
        RATE_COLUMN_RENAMES
    )


def log_rate_model(spark: SparkSession, data: StudySource) -> DataFrame:
    """Regress log search rates on sex, age and ethnic group, per region and citywide."""
    return fit_strata_model(_region_and_city_rates(Study.open(spark, data)), REGION)


def fit_strata_model(rates_df: DataFrame, *by: str) -> DataFrame:
    """Fit one regression per group of log stratum rates on sex, age and ethnic group."""
    coefficients = models.log_rate_model(rates_df, "rate", STRATA, by)
    typed_df = coefficients.withColumn(
        "observations", F.col("observations").cast("int")
    )
    return typed_df.withColumnRenamed("observations", "strata")


def dominant_rate_terms(spark: SparkSession, data: StudySource) -> DataFrame:
    """Find the sex and age terms that predict search rates more strongly than any ethnic group."""
    return describe_dominant_terms(log_rate_model(spark, data))


def describe_dominant_terms(coefficients: DataFrame) -> DataFrame:
    """Summarize ``log_rate_model`` output per region, merging consecutive age band labels."""
    dominant_terms = models.find_dominant_terms(coefficients, MINORITY_GROUPS, [REGION])
    age_label = format_word_list(F.array_remove("dominant", "male"))
    summary = dominant_terms.select(
        REGION,
        F.col("benchmark").alias("largest_ethnic_estimate"),
        F.size("dominant").alias("dominant_terms"),
        F.array_contains("dominant", "male").alias("male_dominant"),
        F.nullif(age_label, F.lit("")).alias("dominant_ages"),
    )
    return recode(summary, "dominant_ages", MERGED_AGE_LABELS)


def top_group_consensus(spark: SparkSession, data: StudySource) -> DataFrame:
    """Check whether one demographic group has the highest rate in most search categories."""
    rates_df = _region_and_city_rates(Study.open(spark, data), category=CATEGORIES)
    attribute_sets = [list(STRATA), ["sex", "ethnic_group"], ["sex", "age_range"]]
    return rates.find_top_group_consensus(
        rates_df, "category", attribute_sets, [REGION]
    )


def compute_city_rates(
    study: Study, searches: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute searches per 1,000 city residents by stratum for each row of ``groups``."""
    population = _population_by_stratum(city_population(study), study.geography.scope())
    strata = join_dimension(
        cross_join_levels(groups, **STRATA), population, list(STRATA)
    )
    return rates.compute_population_rates(
        filter_cohort(searches), strata, [*groups.columns, *STRATA]
    )


def build_demographic_profile(searches: DataFrame, *by: str) -> DataFrame:
    """Break down each group's person searches by gender, by age and by self-defined ethnicity."""
    person_searches = select_cohort(filter_person_searches(searches), not_null=by)
    not_stated = F.col("self_defined_ethnicity") == ETHNICITY_NOT_STATED
    person_searches = override_category(
        person_searches, "ethnic_group", [(not_stated, "not stated")], "ethnicity"
    )
    gender = F.when(F.col("sex").isin(*STRATA["sex"]), F.col("sex")).alias("gender")
    counts = count_searches(
        person_searches, *by, gender, F.col("age_range").alias("age"), "ethnicity"
    )

    unpivoted_df = counts.unpivot([*by, "searches"], None, "breakdown", "label").dropna(
        subset=["label"]
    )
    recoded_df = unpivoted_df.withColumn(
        "label", F.nullif("label", F.lit("not stated"))
    )
    shares = frequency_table(
        recoded_df, "label", [*by, "breakdown"], "searches", weight="searches"
    )
    return shares.fillna({"label": "not stated"})


def _population_by_stratum(population: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum ``people`` by stratum for each row of ``areas``, filling missing strata with 0."""
    strata = cross_join_levels(areas, **STRATA)
    labelled_df = population.withColumn(
        "ethnic_group", leading_letters("self_defined_ethnicity")
    )
    return zero_fill_counts(
        sum_by(labelled_df, strata.columns, ["people"]), strata, strata.columns
    )


def _city_rates(study: Study, **levels: tuple[str, ...]) -> DataFrame:
    """Compute citywide rates by stratum and any extra dimensions in ``levels``."""
    searches, _ = run_concurrently(
        study.spark, study.year_searches, lambda: city_population(study)
    )
    return compute_city_rates(study, searches, build_level_table(study.spark, **levels))


def _region_and_city_rates(study: Study, **levels: tuple[str, ...]) -> DataFrame:
    """Compute regional rates and the rows of ``_city_rates`` in a single pass over the searches."""

    def build_denominators() -> DataFrame:
        population = union_tables(
            get_region_population(study).filter(F.col(REGION) != CITYWIDE),
            city_population(study).withColumn(REGION, F.lit(CITYWIDE)),
        )
        return cross_join_levels(
            _population_by_stratum(population, study.geography.regions_and_city),
            **levels,
        )

    searches, denominators = run_concurrently(
        study.spark, lambda: study.year_searches(REGION), build_denominators
    )
    keys = [REGION, *levels, *STRATA]
    counts = add_total_rows(
        count_searches(filter_cohort(searches), *keys), REGION, CITYWIDE, ["searches"]
    )
    return rates.compute_population_rates(counts, denominators, keys, weight="searches")
