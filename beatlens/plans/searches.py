"""Jobs that build the search table: cleaning, validation, normalization and area assignment."""

from pyspark.sql import DataFrame, SparkSession

from beatlens.operators.validation import validate
from beatlens.plans.geography import BOROUGH, NEIGHBOURHOOD, REGION, WARD
from beatlens.plans.records import RECORD_TYPES, SEARCH_TYPES, build_record_rules
from beatlens.plans.study import StudySource, Study
from beatlens.runtime import resolve_output_folder
from beatlens.sources.tables import write_table


def clean_search_records(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Write the city forces' raw rows as 12-column records, keeping duplicates and invalid values."""
    return write_table(
        Study.open(spark, data).records,
        f"{resolve_output_folder(spark, output)}/records",
    )


def validate_search_records(
    spark: SparkSession, data: StudySource, strict: bool = False
) -> DataFrame:
    """Count the records that violate each rule. In ``strict`` mode any violation fails the job."""
    study = Study.open(spark, data)
    return validate(
        study.records, RECORD_TYPES, build_record_rules(study.vocabulary), strict
    )


def prepare_searches(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Write the search table used by all reports, and quarantine the invalid records."""
    stored_study = Study.open(spark, data).stored(resolve_output_folder(spark, output))
    return stored_study.searches().select(*SEARCH_TYPES)


def locate_searches(spark: SparkSession, data: StudySource) -> DataFrame:
    """Return every search with its borough, police region, ward and neighbourhood."""
    searches = Study.open(spark, data).searches(REGION, WARD, NEIGHBOURHOOD)
    return searches.select(
        "police_force",
        "searched_at",
        "latitude",
        "longitude",
        "object_group",
        "outcome",
        BOROUGH,
        REGION,
        WARD,
        NEIGHBOURHOOD,
    )
