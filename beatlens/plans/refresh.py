"""Jobs that refresh the persisted analysis tables.

A table is reused if its input files are unchanged, unless ``force`` is set. A changed input
rebuilds only its dependent tables, and an interrupted run resumes by building the missing ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.operators.joins import union_tables
from beatlens.plans import lookups
from beatlens.plans.geography import BOROUGH, ALL_AREA_LEVELS, REGION
from beatlens.plans.maps import HOTSPOT_CELLS, STREET_CELLS
from beatlens.plans.records import clean_records
from beatlens.plans.releases import ReleaseStore
from beatlens.plans.study import StudySource, Study
from beatlens.runtime import run_concurrently, resolve_output_folder


def refresh_analysis_tables(
    spark: SparkSession,
    data: StudySource,
    output: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Refresh the seven analysis tables and return each table's row count and control total."""
    output_folder = resolve_output_folder(spark, output)
    study = Study(Study.open(spark, data).inputs).shelved(output_folder, force)

    @lookups.shelved("release_archives")
    def current_records(study: Study) -> DataFrame:
        store = ReleaseStore(spark, f"{output_folder}/releases")
        store.apply(study.inputs.read("release_archives"))
        return store.records()

    def refresh_table(
        job_name: str, builder: lookups.LookupTable, control_column: str | None = None
    ) -> DataFrame:
        return builder(study).agg(
            F.lit(job_name).alias("job_name"),
            F.count("*").alias("row_count"),
            (F.sum(control_column) if control_column else F.lit(None))
            .cast("double")
            .alias("control_total"),
        )

    jobs = [
        ("clean_search_records", records),
        ("reload_search_releases", current_records),
        ("build_city_population", lookups.city_population, "people"),
        ("build_borough_population", lookups.borough_population, "people"),
        ("build_historical_totals", lookups.historical_totals, "searches"),
        ("build_deprivation_ranks", lookups.deprivation_ranks),
        ("build_station_names", lookups.station_places),
    ]
    return union_tables(
        *run_concurrently(spark, *(partial(refresh_table, *job) for job in jobs))
    )


def build_report_tables(
    spark: SparkSession,
    data: StudySource,
    output: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Persist the tables used by the annual reports: records, searches, lookups and maps.

    Returns each ``table_name`` with its ``row_count``.
    """
    output_folder = resolve_output_folder(spark, output)
    study = Study(Study.open(spark, data).inputs).shelved(output_folder, force)
    geography = study.geography
    lookup_builders = [
        records,
        lookups.borough_population,
        lookups.city_population,
        lookups.historical_totals,
        lookups.deprivation_ranks,
        lookups.station_places,
        lookups.event_calendar,
    ]
    builders = {
        "searches": lambda: study.stored(output_folder, *ALL_AREA_LEVELS).searches(),
        "borough_neighbourhoods": lambda: geography.neighbourhoods_meeting(BOROUGH),
        "region_neighbourhoods": lambda: geography.neighbourhoods_meeting(REGION),
        "city_grid": lambda: geography.city_grid(HOTSPOT_CELLS),
        "region_grids": lambda: geography.region_grids(STREET_CELLS),
        "boroughs": lambda: geography.with_region(geography.boroughs),
        "wards": lambda: geography.wards,
        "neighbourhoods": lambda: geography.neighbourhoods,
        **{builder.__name__: partial(builder, study) for builder in lookup_builders},
    }
    tables = zip(builders, run_concurrently(spark, *builders.values()), strict=True)
    row_count = F.count("*").alias("row_count")
    return union_tables(
        *(
            table.agg(F.lit(name).alias("table_name"), row_count)
            for name, table in tables
        )
    )


@lookups.shelved("search_records")
def records(study: Study) -> DataFrame:
    """Return the cleaned records from the city's police forces, including invalid ones."""
    return clean_records(study.inputs.read("search_records"))
