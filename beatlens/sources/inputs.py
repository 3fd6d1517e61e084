"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "search_records": """
        source_path string, search_type string, searched_at timestamp,
        part_of_a_policing_operation string, policing_operation string,
        latitude double, longitude double, gender string, age_range string,
        self_defined_ethnicity string, officer_defined_ethnicity string, legislation string,
        object_of_search string, outcome string, outcome_linked_to_object_of_search string,
        removal_of_more_than_just_outer_clothing string""",
    "release_archives": """
        archive_id bigint, feed_id bigint, archive_name string, released_at timestamp,
        zip_bytes binary""",
    "ward_crime": """
        ward_code string, ward_name string, major_text string, minor_text string,
        look_up_borough_name string""",
    "area_boundaries": "area_code string, layer_name string, area_name string, geojson string",
    "ward_lookup": "ward_code string, ward_name string, borough_code string, borough_name string",
    "borough_regions": "borough_name string, region_name string",
    "population_projections": "borough_name string, sex string, age string, ethnic_group string",
    "historical_searches": """
        financial_year string, force_name string, reason_for_search_arrest string,
        ethnic_group string, searches string""",
    "deprivation_scores": "neighbourhood_code string, borough_name string, imd_score double",
    "stations": "station_id bigint, station_name string, longitude double, latitude double",
    "event_calendar": "region_name string, event_date date, event_name string",
    "label_map": "field_name string, raw_label string, clean_label string",
}


class Inputs:
    """Reads input tables stored under ``folder`` as ``<name>.parquet`` files or folders.

    ``overrides`` replace individual tables, for example with DataFrames from a catalog.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        if unknown_tables := set(overrides) - set(SCHEMAS):
            raise ValueError(f"not input tables: {sorted(unknown_tables)}")
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._overrides = overrides

    def read(self, table: str, *extra_fields: str) -> DataFrame:
        """Read a table using its declared schema.

        Tables that gain a column per period declare only their fixed columns. Use ``extra_fields``
        to add the period columns to read, such as ``y2022 double``.
        """
        if table in self._overrides:
            return self._overrides[table]
        schema = ", ".join([SCHEMAS[table], *extra_fields])
        return self.spark.read.schema(schema).parquet(self._path(table))

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table using the schema inferred from its files."""
        if table in self._overrides:
            return self._overrides[table]
        return self.spark.read.parquet(self._path(table))

    def fingerprint(self, *tables: str) -> str | None:
        """Hash the tables' file paths, sizes and modification times for cache invalidation.

        No file is opened. Returns None if any table is overridden, as it has no files to hash.
        """
        if not self._overrides.keys().isdisjoint(tables):
            return None
        paths = [self._path(table) for table in tables]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"
