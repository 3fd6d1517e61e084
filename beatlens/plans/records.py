"""Transform raw rows into *records* and then *searches*. Every step supports batch and streaming.

A record is a cleaned row from one of the city's police forces. A search is a valid record from 2018
onwards that has harmonised labels and belongs to the city.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match
from beatlens.functions.dates import utc_midnight
from beatlens.operators.cleaning import (
    classify_by_pattern,
    look_up,
    normalize_columns,
    materialize_columns,
    recode,
    override_category,
)
from beatlens.operators.periods import add_periods
from beatlens.operators.spatial.containment import AreaIndex, assign_area, geofence
from beatlens.operators.validation import (
    Between,
    OneOf,
    Rule,
    check_schema,
    filter_valid,
    with_failed_rules,
)
from beatlens.plans.terms import (
    FIRST_MONTH,
    FORCES,
    SECTION_1,
    SECTION_60,
    TRANSPORT_POLICE,
    SINGLE_CATEGORY_OBJECTS,
    UNKNOWN,
    Vocabulary,
)

COORDINATE_COLUMNS = ("longitude", "latitude")
RECORD_TYPES = {
    "police_force": "string",
    "search_type": "string",
    "searched_at": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "gender": "string",
    "age_range": "string",
    "self_defined_ethnicity": "string",
    "officer_defined_ethnicity": "string",
    "legislation": "string",
    "object_of_search": "string",
    "outcome": "string",
}
OPTIONAL_LABELS = (
    "gender",
    "age_range",
    "self_defined_ethnicity",
    "officer_defined_ethnicity",
    "legislation",
    "object_of_search",
    "outcome",
)
CASE_INSENSITIVE_LABELS = ("gender", "object_of_search", "outcome")
REMAPPED_LABELS = ("object_of_search", "outcome")
SEARCH_TYPES = {
    **RECORD_TYPES,
    "object_group": "string",
    "category": "string",
    "hit": "boolean",
    "ethnic_group": "string",
    "month_start": "date",
}
QUARANTINE_TYPES = {**RECORD_TYPES, "failed_rules": "array<string>"}


def with_police_force(raw_df: DataFrame, path_column: str) -> DataFrame:
    """Add ``police_force`` based on the source file path; null for forces outside the city."""
    return materialize_columns(
        classify_by_pattern(raw_df, path_column, FORCES, "police_force"),
        ["police_force"],
    )


def clean_records(raw_df: DataFrame) -> DataFrame:
    """Filter to city forces and normalise the record columns, leaving bad values for validation."""
    city_records = with_police_force(raw_df, "source_path").filter(
        F.col("police_force").isNotNull()
    )
    return normalize_columns(
        city_records.select(*RECORD_TYPES), lower=CASE_INSENSITIVE_LABELS
    )


def build_record_rules(vocabulary: Vocabulary) -> list[Rule]:
    """Build the record validation rules: allowed label values and valid coordinate ranges."""
    return [
        OneOf("police_force", tuple(FORCES.values()), nullable=False),
        OneOf("search_type", vocabulary["search_type"], nullable=False),
        *(OneOf(field, vocabulary[field]) for field in OPTIONAL_LABELS),
        Between("latitude", -90, 90),
        Between("longitude", -180, 180),
    ]


def filter_valid_records(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the valid records from 2018 onwards, with harmonised labels."""
    check_schema(records, RECORD_TYPES)
    period_records = materialize_columns(
        records.filter(_is_in_study_period()), CASE_INSENSITIVE_LABELS
    )
    return _harmonise_labels(
        filter_valid(period_records, build_record_rules(vocabulary)), vocabulary
    )


def validate_records(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``filter_valid_records`` output plus invalid records, so one pass can write both.

    Invalid records keep their original values and have ``failed_rules`` set; it is null otherwise.
    """
    check_schema(records, RECORD_TYPES)
    validated = with_failed_rules(
        materialize_columns(records, CASE_INSENSITIVE_LABELS),
        build_record_rules(vocabulary),
    )
    filtered = materialize_columns(validated, ["failed_rules"]).filter(
        is_quarantined() | _is_in_study_period()
    )
    harmonised = _harmonise_labels(
        filtered.withColumn("_raw", F.struct(*REMAPPED_LABELS)), vocabulary
    )
    for name in REMAPPED_LABELS:
        harmonised = override_category(
            harmonised, name, [(is_quarantined(), F.col("_raw")[name])]
        )
    return harmonised.drop("_raw")


def assign_city_areas(
    df: DataFrame, city_index: AreaIndex, layers: Sequence[AreaIndex] = ()
) -> DataFrame:
    """Convert valid records into searches, tagged with their area in each of ``layers``.

    The transport police operate nationwide, so their records must fall within ``city_index``.
    Records from other forces do not require coordinates, and quarantined rows pass through.
    """
    requires_geofence = F.col("police_force") == TRANSPORT_POLICE
    if "failed_rules" in df.columns:
        requires_geofence &= ~is_quarantined()
    other_layers = [layer for layer in layers if layer is not city_index]
    if len(other_layers) == len(layers):
        df = geofence(df, city_index, *COORDINATE_COLUMNS, applies_to=requires_geofence)
    else:
        df = assign_area(df, city_index, *COORDINATE_COLUMNS)
        df = df.filter(~requires_geofence | F.col(city_index.keys[0]).isNotNull())
    for layer in other_layers:
        df = assign_area(df, layer, *COORDINATE_COLUMNS)
    return df


def is_quarantined() -> Column:
    """Return a predicate matching the invalid rows in ``validate_records`` output."""
    return F.col("failed_rules").isNotNull()


def _is_in_study_period() -> Column:
    return F.col("searched_at") >= utc_midnight(FIRST_MONTH)


def _is_under_section(section_number: int) -> Column:
    return F.col("legislation").endswith(f"(section {section_number})")


def _harmonise_labels(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    # Section 60 only authorises searches for weapons, so override the value the officer entered.
    df = override_category(
        records, "object_of_search", [(_is_under_section(60), "offensive weapons")]
    )
    df = recode(
        df, "object_of_search", vocabulary["object_of_search"], UNKNOWN, "object_group"
    )
    df = recode(df, "outcome", vocabulary["outcome"], UNKNOWN)
    object_group = F.col("object_group")
    outcome = F.col("outcome")
    legal_power = first_match(
        [(_is_under_section(60), SECTION_60), (_is_under_section(1), SECTION_1)]
    )
    category_rules = [
        (object_group.isin(*SINGLE_CATEGORY_OBJECTS), object_group),
        (object_group == "weapons", legal_power),
    ]
    derived_columns = {
        "category": first_match(category_rules),
        "hit": F.when(outcome != UNKNOWN, outcome != "no further action"),
    }
    ethnic_groups = vocabulary.first_words("self_defined_ethnicity")
    df = look_up(
        df.withColumns(derived_columns),
        "self_defined_ethnicity",
        ethnic_groups,
        "ethnic_group",
    )
    return add_periods(df, "searched_at", {"month_start": "month"})
