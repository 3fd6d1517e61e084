"""Jobs that build the supporting tables: residents, past totals, deprivation, places and crime."""

from collections.abc import Callable
from datetime import date
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.dates import Period
from beatlens.operators.aggregation import (
    build_denominators,
    count_by,
    fiscal_year_totals,
)
from beatlens.operators.cleaning import (
    bin_values,
    canonicalize_names,
    normalize_columns,
    period_columns,
    recode,
    select_cohort,
    unpivot_periods,
)
from beatlens.operators.ranking import add_percentile_rank
from beatlens.plans.geography import NEIGHBOURHOOD, WARD
from beatlens.plans.records import COORDINATE_COLUMNS
from beatlens.plans.study import StudySource, Study
from beatlens.plans.terms import CITYWIDE
from beatlens.runtime import resolve_output_folder
from beatlens.sources.tables import write_table

POPULATION_COLUMN = "y2022"
POPULATION_KEYS = ("borough_name", "sex", "age_range", "self_defined_ethnicity")
WHOLE_CITY_LABEL = "Greater City"
# Rows of the population projections that only repeat other rows' figures.
POPULATION_SUBTOTALS = {
    "borough_name": ("Inner City", "Outer City"),
    "age": ("All ages",),
    "ethnic_group": ("All persons", "BAME"),
}
# The age bands of the search records, and the last age in each but the oldest.
AGE_RANGES = ("under 10", "10-17", "18-24", "25-34", "over 34")
AGE_BREAKS = (9, 17, 24, 34)

# The city's forces as the annual statistics spell them.
HISTORICAL_FORCES = ("Metro Police", "Transport Police", "City, Old")
FIRST_HISTORICAL_YEAR = date(2009, 4, 1)

# Station entries that are not stations, and the parts of names that say nothing about the place.
NON_STATION_PATTERN = r"^Gates "
STATION_NAME_STRIP_PATTERNS = (
    r" Crosslink$",
    r"^City ",
    r" (Central|East|North|South|West)$",
    r" Terminal .+$",
    r" Tram$",
    r" Station$",
    r" for .+$",
    r"\b\(+\)\b",
)

VIOLENT_OFFENCE = "Violence with Injury"
CRIME_MONTH_COLUMN = "x%Y%m"
RECENT_CRIME_MONTHS = 3

LookupTable = Callable[[Study], DataFrame]


def shelved(*sources: str) -> Callable[[LookupTable], LookupTable]:
    """Keep what a function derives from these inputs on the study's shelf, under its name."""

    def keep(build: LookupTable) -> LookupTable:
        @wraps(build)
        def fetch(study: Study) -> DataFrame:
            return study.shelf.get(build.__name__, sources, partial(build, study))

        return fetch

    return keep


@shelved("population_projections", "label_map")
def borough_population(study: Study) -> DataFrame:
    """Residents per borough in the searches' vocabulary; the city's total is as published."""
    rows = study.inputs.read("population_projections", f"{POPULATION_COLUMN} double")
    age = F.when(F.col("age").rlike(r"\A\d+\z"), F.col("age").cast("double"))
    rows = bin_values(
        normalize_columns(rows, lower=["sex"]), age, AGE_BREAKS, AGE_RANGES, "age_range"
    )
    rows = recode(rows, "borough_name", {WHOLE_CITY_LABEL: CITYWIDE})
    ethnicities = study.vocabulary["ethnic_group"]
    rows = recode(rows, "ethnic_group", ethnicities, into="self_defined_ethnicity")
    return build_denominators(
        [rows], POPULATION_COLUMN, POPULATION_KEYS, POPULATION_SUBTOTALS
    )


@shelved("population_projections", "label_map")
def city_population(study: Study) -> DataFrame:
    """The whole city's rows of ``borough_population``."""
    residents = borough_population(study)
    return residents.filter(F.col("borough_name") == CITYWIDE).drop("borough_name")


@shelved("historical_searches")
def historical_totals(study: Study) -> DataFrame:
    """The city forces' published searches per financial year, force and reason."""
    published = study.inputs.read("historical_searches")
    ours = select_cohort(published, include={"force_name": HISTORICAL_FORCES})
    keys = ["force_name", "reason_for_search_arrest"]
    totals = fiscal_year_totals(ours, "financial_year", "searches", keys)
    return totals.filter(F.col("year_start") >= FIRST_HISTORICAL_YEAR)


@shelved("deprivation_scores")
def deprivation_ranks(study: Study) -> DataFrame:
    """Each neighbourhood's place from 0, the most deprived, to 1, and that as a whole percent."""
    scores = study.inputs.read("deprivation_scores").select(NEIGHBOURHOOD, "imd_score")
    return add_percentile_rank(scores, "imd_score").withColumnRenamed(
        "percentile", "imd_perc"
    )


@shelved("stations", "label_map")
def station_places(study: Study) -> DataFrame:
    """Each station with the short name of the place that it serves."""
    named = canonicalize_names(
        study.inputs.read("stations"),
        "station_name",
        "place_name",
        drop=NON_STATION_PATTERN,
        strip=STATION_NAME_STRIP_PATTERNS,
        aliases=study.vocabulary["station_alias"],
        overrides=study.vocabulary["station_override"],
    )
    return named.select("station_id", "place_name", *COORDINATE_COLUMNS)


@shelved("event_calendar")
def event_calendar(study: Study) -> DataFrame:
    """The days of large public events in each region."""
    return study.inputs.read("event_calendar")


def count_recent_violence(study: Study) -> tuple[DataFrame, Period]:
    """Violent ``crimes`` per ward over the last months of the crime table, and those months."""
    returns = study.inputs.read_as_stored("ward_crime")
    months = period_columns(returns, CRIME_MONTH_COLUMN)
    if not months:
        raise ValueError("ward_crime has no month columns")
    period = Period.ending(max(months.values()), RECENT_CRIME_MONTHS)
    recent = {
        name: month for name, month in months.items() if month >= period.first_month
    }
    ward = ["look_up_borough_name", "ward_name", WARD]
    violent = returns.filter(F.col("minor_text") == VIOLENT_OFFENCE)
    monthly = unpivot_periods(violent, ward, recent, "month_start", "crimes")
    return count_by(monthly, ward, "crimes", weight="crimes"), period


def build_city_population(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Store the city's residents by sex, age band and ethnicity: the base of its search rates."""
    table = city_population(Study.open(spark, data))
    return write_table(table, f"{resolve_output_folder(spark, output)}/city_population")


def build_borough_population(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Store each borough's residents by sex, age band and ethnicity, for regional rates."""
    table = borough_population(Study.open(spark, data))
    return write_table(
        table, f"{resolve_output_folder(spark, output)}/borough_population"
    )


def build_historical_totals(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Store the annual search totals that reach back before the individual records."""
    table = historical_totals(Study.open(spark, data))
    return write_table(
        table, f"{resolve_output_folder(spark, output)}/historical_totals"
    )


def build_deprivation_ranks(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Store the neighbourhoods' deprivation percentiles."""
    table = deprivation_ranks(Study.open(spark, data))
    return write_table(
        table, f"{resolve_output_folder(spark, output)}/deprivation_ranks"
    )


def build_station_names(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Store the place names after which hotspots are labelled."""
    table = station_places(Study.open(spark, data))
    return write_table(table, f"{resolve_output_folder(spark, output)}/station_places")


def ward_violence_recent(spark: SparkSession, data: StudySource) -> DataFrame:
    """Violence with injury per ward over the latest three months of recorded crime."""
    crimes, period = count_recent_violence(Study.open(spark, data))
    return crimes.select(
        *crimes.drop("crimes").columns,
        F.lit(period.first_month).alias("from_month"),
        F.lit(period.last_month).alias("to_month"),
        "crimes",
    )
