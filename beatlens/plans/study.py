"""Input data for a set of reports, with shared preprocessing computed once."""

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from os import PathLike
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike
from beatlens.functions.dates import Period
from beatlens.operators.aggregation import count_by
from beatlens.operators.periods import latest_month
from beatlens.operators.spatial.containment import assign_area
from beatlens.operators.validation import check_schema
from beatlens.plans.geography import (
    BOROUGH,
    AREA_LEVEL_SOURCES,
    Geography,
    get_city_boundary_level,
)
from beatlens.plans.records import (
    COORDINATE_COLUMNS,
    QUARANTINE_TYPES,
    RECORD_TYPES,
    filter_valid_records,
    clean_records,
    is_quarantined,
    assign_city_areas,
    validate_records,
)
from beatlens.plans.terms import Vocabulary
from beatlens.runtime import run_concurrently, once, repartition_if_small
from beatlens.sources.inputs import Inputs
from beatlens.sources.shelf import PersistentTableCache, ReadOnlyTableCache, TableCache
from beatlens.sources.tables import (
    Target,
    read_table,
    get_table_metadata,
    write_routed_tables,
    write_table,
)

YEAR = "search_year"


class Study:
    """One set of inputs, and the vocabulary, geography and calendar derived from it.

    Every job takes either an input folder or a study. Jobs given the same study share its
    preprocessing, and a ``stored`` study also avoids re-reading the raw records. With a
    ``PersistentTableCache``, lookups and maps persist across runs. ``records`` overrides the cleaned
    ``search_records``; pass a ``revision`` that changes with them to allow reuse of stored searches.
    """

    def __init__(
        self,
        inputs: Inputs,
        records: DataFrame | None = None,
        shelf: TableCache | None = None,
        revision: str | None = None,
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.shelf = shelf or TableCache()
        self.geography = Geography(inputs, shelf=self.shelf)
        self._records = records
        self._revision = None if records is None else revision or uuid.uuid4().hex

    @staticmethod
    def open(spark: SparkSession, data: "Data") -> "Study":
        return data if isinstance(data, Study) else Study(Inputs(spark, data))

    @property
    @once
    def records(self) -> DataFrame:
        """The cleaned records, including invalid ones. A schema mismatch fails every job here."""
        records = self._records
        if records is None:
            records = clean_records(self.inputs.read_as_stored("search_records"))
        check_schema(records, RECORD_TYPES)
        return records

    @property
    @once
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.inputs.read("label_map"))

    @property
    def report_year(self) -> Period:
        """The twelve months ending with the latest record's month, regardless of today's date."""
        if self._latest_month is None:
            raise ValueError("no record has a date, so there is no period to report on")
        return Period.ending(self._latest_month, 12)

    @property
    def last_month(self) -> date:
        return self.report_year.last_month

    def searches(self, *places: str, period: Period | None = None) -> DataFrame:
        """Return searches with the requested area columns, optionally filtered to ``period``.

        Validation, label mapping and area assignment run during the scan, without shuffling or
        persisting the searches.
        """
        searches = self._searches(*places)
        return self._within(searches, period) if period else searches

    def year_searches(self, *places: str) -> DataFrame:
        """Return the report year's searches with the requested area columns."""
        get_searches = partial(self._searches, *places)
        return self._within(
            *run_concurrently(self.spark, get_searches, lambda: self.report_year)
        )

    def last_month_searches(self, *places: str) -> DataFrame:
        """Return the latest month's searches with the requested area columns."""
        return self._within(self._searches(*places), Period.ending(self.last_month, 1))

    def shelved(self, folder: str, force: bool = False) -> "Study":
        """Return a study of the same inputs that caches its lookups and maps in ``folder``."""
        cache = PersistentTableCache(self.inputs, folder, force)
        return Study(self.inputs, self._records, cache, self._revision)

    def stored(self, folder: str, *places: str) -> "StoredStudy":
        """Persist ``searches`` and ``quarantine`` in ``folder`` and return a study backed by it.

        Both tables are written in one pass. The write is skipped if the existing searches have the
        requested area columns and were built from the same inputs.
        """
        cache = self.shelf
        if not isinstance(cache, PersistentTableCache):
            cache = PersistentTableCache(self.inputs, folder)
        metadata = get_table_metadata(self.spark, f"{folder}/searches")
        is_current = (
            cache.is_current(metadata) and metadata["revision"] == self._revision
        )
        if not (is_current and set(places) <= set(metadata["columns"])):
            self._write_searches(folder, places, cache)
        return StoredStudy.read(self.inputs, folder, self.shelf)

    def store_quarantine(self, folder: str) -> None:
        """Write only the ``quarantine`` table, for jobs that read the searches just once."""
        invalid = validate_records(self.records, self.vocabulary).filter(
            is_quarantined()
        )
        write_table(invalid.select(*QUARANTINE_TYPES), f"{folder}/quarantine")

    def _write_searches(
        self, folder: str, places: Sequence[str], shelf: PersistentTableCache
    ) -> None:
        sources = {"label_map"}.union(
            *(AREA_LEVEL_SOURCES[level] for level in (BOROUGH, *places))
        )
        if self._records is None:
            sources.add("search_records")

        def validate() -> DataFrame:
            # Fingerprint the inputs before reading, so a file arriving in between is not missed.
            shelf.stamp(sources)
            return validate_records(
                repartition_if_small(self.records, "searched_at"), self.vocabulary
            )

        validated, month = run_concurrently(
            self.spark,
            lambda: self._placed(validate, places),
            lambda: self._latest_month,
        )
        validated = validated.withColumn(
            YEAR, F.when(~is_quarantined(), F.year("month_start"))
        )
        columns = validated.drop("failed_rules").columns
        metadata = {
            "last_month": month and month.isoformat(),
            "inputs": shelf.stamp(sources),
            "revision": self._revision,
            "columns": columns,
        }
        targets = {
            False: Target(f"{folder}/searches", columns, metadata),
            True: Target(f"{folder}/quarantine", list(QUARANTINE_TYPES)),
        }
        write_routed_tables(validated, is_quarantined(), targets, partition_by=[YEAR])

    @property
    @once
    def _latest_month(self) -> date | None:
        return self.records.agg(latest_month("searched_at")).first()[0]

    @once
    def _searches(self, *places: str) -> DataFrame:
        return self._placed(
            lambda: filter_valid_records(self.records, self.vocabulary), places
        )

    def _within(self, searches: DataFrame, period: Period) -> DataFrame:
        return searches.filter(period.holds_time("searched_at"))

    def _placed(
        self, validate: Callable[[], DataFrame], places: Sequence[str]
    ) -> DataFrame:
        """Prepare the validated records and spatial indexes concurrently, then assign areas."""
        index_builders = (
            partial(self.geography.index, level)
            for level in (get_city_boundary_level(places), *places)
        )
        validated, city_index, *area_indexes = run_concurrently(
            self.spark, validate, *index_builders
        )
        return assign_city_areas(validated, city_index, area_indexes)


class StoredStudy(Study):
    """A study backed by preprocessed ``searches``. Missing area columns are added on demand."""

    def __init__(
        self,
        inputs: Inputs,
        searches: DataFrame,
        last_month: date | None,
        shelf: TableCache | None = None,
    ):
        super().__init__(inputs, shelf=shelf)
        self._table = searches
        self._last_month = last_month

    @classmethod
    def read(cls, inputs: Inputs, folder: str, shelf: TableCache | None = None) -> Self:
        """Load the study that ``Study.stored`` wrote to ``folder``."""
        path = f"{folder}/searches"
        searches = read_table(inputs.spark, path)
        month = get_table_metadata(inputs.spark, path)["last_month"]
        return cls(inputs, searches, month and date.fromisoformat(month), shelf)

    @classmethod
    def sealed(cls, spark: SparkSession, folder: str) -> Self:
        """Load a study from the searches, lookups and maps in ``folder``, without raw inputs."""
        return cls.read(
            Inputs(spark, folder), folder, ReadOnlyTableCache(spark, folder)
        )

    @property
    def _latest_month(self) -> date | None:
        return self._last_month

    def shelved(self, folder: str, force: bool = False) -> "StoredStudy":
        return self

    def stored(self, folder: str, *places: str) -> "StoredStudy":
        return self

    def store_quarantine(self, folder: str) -> None:
        """No-op: the quarantine table was written together with the stored searches."""

    def _searches(self, *places: str) -> DataFrame:
        searches = self._table
        for level in places:
            if level not in searches.columns:
                index = self.geography.index(level)
                searches = assign_area(
                    searches.drop(*index.keys), index, *COORDINATE_COLUMNS
                )
        return searches

    def _within(self, searches: DataFrame, period: Period) -> DataFrame:
        if YEAR in searches.columns:
            year_range = period.first_month.year, period.last_month.year
            searches = searches.filter(F.col(YEAR).between(*year_range))
        return searches.filter(period.holds_day("month_start"))


StudySource = str | PathLike | Study


def count_searches(searches: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Count ``searches`` grouped by ``keys``."""
    return count_by(searches, keys, "searches")
