"""Jobs that ingest police force ZIP releases, which republish and revise monthly CSV files."""

import re
import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatlens.functions.text import null_if_missing
from beatlens.operators.aggregation import sum_by
from beatlens.operators.cleaning import normalize_columns
from beatlens.operators.joins import (
    find_missing_members,
    zero_fill_counts,
    union_tables,
)
from beatlens.plans.records import (
    CASE_INSENSITIVE_LABELS,
    RECORD_TYPES,
    with_police_force,
)
from beatlens.plans.study import StudySource, Study
from beatlens.plans.terms import FORCES
from beatlens.runtime import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    repartition_if_small,
    get_task_count,
)
from beatlens.sources.csv_files import (
    ARCHIVE,
    FILE,
    RECORD,
    extract_archives,
    read_event_csvs,
    read_zipped_csvs,
    cast_columns,
    cast_value,
)
from beatlens.sources.folders import literal_path
from beatlens.sources.inputs import SCHEMAS
from beatlens.sources.tables import (
    Target,
    read_table,
    get_table_metadata,
    get_table_version,
    write_routed_tables,
    write_table,
)
from beatlens.sources.unpacking import CsvLayout

SEARCH_FILE_SUFFIX = "stop-and-search.csv"
SEARCH_FILE_PATTERN = rf"{re.escape(SEARCH_FILE_SUFFIX)}\Z"
HEADER_ALIASES = {"type": "search_type", "date": "searched_at"}
CSV_TYPES = {
    name: dtype for name, dtype in RECORD_TYPES.items() if name != "police_force"
}

ARCHIVE_COLUMNS = ("feed_id", "archive_id", "archive_name", "released_at")
FILE_KEY = ("feed_id", "member_path")
VERSION_KEY = ("archive_id", "member_path")
COPY_KEY = ("load", "copy")
ENTRY_SCHEMA = f"""
    feed_id bigint, archive_id bigint, archive_name string, released_at timestamp, copy bigint,
    member_path string, problem string, {", ".join(map(" ".join, RECORD_TYPES.items()))},
    load string, entry string"""
ARCHIVES_PER_LOAD = 1_000_000


class ReleaseStore:
    """Incrementally maintain the current version of every monthly file in ``folder``.

    Each load adds a partition to ``entries``, and to ``quarantine`` if needed, then publishes a
    version of the ``ledger``, which has one row per archive and per file. The ledger write is the
    commit: until then readers see the previous state, so an interrupted load is safe to retry.

    Ledger version n compacts as many loads as the largest power of two that divides n. The ledger
    therefore spans O(log n) versions, each row is rewritten O(log n) times, and a load reads
    little history beyond the archive ids. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._ledger_path = f"{folder}/ledger"

    @property
    def loads(self) -> int:
        """The number of committed loads."""
        return get_table_version(self._spark, self._ledger_path)

    def apply(
        self, archives: DataFrame, archives_per_load: int = ARCHIVES_PER_LOAD
    ) -> bool:
        """Load new archives and return whether anything was written.

        Archives are selected with a broadcast semi join on at most ``archives_per_load`` ids to
        avoid shuffling their binary content. A larger backlog is split across several loads.
        """
        initial_loads = self.loads
        batch_size = archives_per_load
        while batch_size == archives_per_load:
            ids = archives.select("archive_id").dropna().distinct()
            if loads := self.loads:
                ids = find_missing_members(ids, self._ledger(loads), ["archive_id"])
            ids, metrics = materialize_with_metrics(
                ids.limit(archives_per_load), count=F.count("*")
            )
            batch_size = metrics["count"]
            if batch_size or not loads:
                self._load(
                    archives.join(F.broadcast(ids), "archive_id", "left_semi"),
                    loads + 1,
                )
        return self.loads > initial_loads

    def files(self) -> DataFrame:
        """Return one row per file with its current version, record counts and version count."""
        return self._current().drop(*COPY_KEY)

    def records(self) -> DataFrame:
        """Return the records from the current version of every file."""
        join_keys = [*COPY_KEY, *VERSION_KEY]
        all_records = self._entries().filter(F.col("entry") == RECORD)
        current = all_records.join(
            self._current().select(*join_keys), join_keys, "left_semi"
        )
        return current.select("feed_id", *VERSION_KEY, *RECORD_TYPES)

    def quarantine(self) -> DataFrame:
        """Return the unreadable archives from committed loads, each with its ``problem``."""
        return _get_unreadable_archives(self._ledger(self.loads))

    def snapshot(self) -> DataFrame:
        """Return the ``current`` snapshot table of records, rewriting it only after a new load."""
        path = f"{self._folder}/current"
        metadata = {"loads": self.loads}
        if get_table_metadata(self._spark, path) == metadata:
            return read_table(self._spark, path)
        return write_table(self.records(), path, notes=metadata)

    def _load(self, archives: DataFrame, version: int) -> None:
        # Duplicate archives are all parsed, but the ledger keeps only the first copy of each.
        partition = f"load={version}-{uuid.uuid4().hex[:8]}"
        entries = _parse(
            archives.withColumn("copy", F.monotonically_increasing_id()), "copy"
        )
        entries.write.partitionBy("entry").parquet(
            f"{self._folder}/entries/{partition}"
        )
        grouped = self._entries(partition).groupBy(
            *ARCHIVE_COLUMNS, *COPY_KEY, "member_path", "problem"
        )
        ledger_rows = (
            grouped.agg(
                F.count_if(F.col("entry") == RECORD).alias("records"),
                F.count("outcome").alias("with_outcome"),
            )
            .withColumn(
                "first_copy", F.min("copy").over(Window.partitionBy("archive_id"))
            )
            .filter("copy = first_copy")
            .drop("first_copy")
        )
        ledger_rows, metrics = materialize_with_metrics(
            ledger_rows, problems=F.count("problem")
        )
        if metrics["problems"]:
            _get_unreadable_archives(ledger_rows).write.parquet(
                f"{self._folder}/quarantine/{partition}"
            )
        if version % 2 == 0:
            ledger_rows = union_tables(
                ledger_rows, self._ledger(version - 1, after=version & (version - 1))
            )
        write_table(ledger_rows.hint("rebalance"), self._ledger_path)

    def _ledger(self, end_version: int, after: int = 0) -> DataFrame:
        versions = [end_version]
        while (previous_version := versions[-1] & (versions[-1] - 1)) > after:
            versions.append(previous_version)
        return read_table(self._spark, self._ledger_path, versions)

    def _entries(self, partition: str = "") -> DataFrame:
        root = f"{self._folder}/entries"
        reader = self._spark.read.schema(ENTRY_SCHEMA).option("basePath", root)
        return reader.parquet(literal_path(f"{root}/{partition}"))

    def _current(self) -> DataFrame:
        """Return each file's latest version, breaking release time ties by highest archive id."""
        value_columns = ["records", "with_outcome", *COPY_KEY]
        latest = F.max(F.struct("released_at", "archive_id", *value_columns))
        versions = self._ledger(self.loads).dropna(subset=["member_path"])
        return versions.groupBy(*FILE_KEY).agg(
            *(
                latest[name].alias(name)
                for name in ("archive_id", "released_at", *value_columns)
            ),
            F.count("*").alias("versions"),
        )


def ingest_search_archives(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Ingest the city forces' records from every release, and quarantine unreadable archives."""
    folder = resolve_output_folder(spark, output)
    entries = _parse(Study.open(spark, data).inputs.read("release_archives"))
    targets = {
        RECORD: Target(f"{folder}/archive_records", [*VERSION_KEY, *RECORD_TYPES]),
        ARCHIVE: Target(f"{folder}/archive_quarantine", [*ARCHIVE_COLUMNS, "problem"]),
    }
    should_write = (F.col("entry") == RECORD) | F.col("problem").isNotNull()
    write_routed_tables(entries.filter(should_write), F.col("entry"), targets)
    return read_table(spark, targets[RECORD].path)


def reload_search_releases(
    spark: SparkSession, data: StudySource, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally load releases, replacing each file's records with its latest version.

    The backlog is applied oldest first in ``loads`` batches to limit the work lost on failure.
    """
    archives = Study.open(spark, data).inputs.read("release_archives")
    store = ReleaseStore(spark, f"{resolve_output_folder(spark, output)}/releases")
    release_times = archives.select(F.unix_seconds("released_at").alias("time"))
    cutoffs = release_times.approxQuantile(
        "time", [i / loads for i in range(1, loads)], 0.01
    )
    cutoff_filters = [
        F.col("released_at") <= F.timestamp_seconds(F.lit(cutoff)) for cutoff in cutoffs
    ]
    for previous_filter, current_filter in pairwise(
        [F.lit(False), *cutoff_filters, F.lit(True)]
    ):
        store.apply(archives.filter(current_filter & ~previous_filter))
    return store.snapshot()


def release_revisions(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Diff each version of a monthly file against the previous version.

    Records are compared as multisets, so an update counts as one withdrawn and one added record.
    ``record_changes`` stores each changed record with the number of copies ``added`` or
    ``withdrawn`` in that version.
    """
    folder = resolve_output_folder(spark, output)
    entries = _parse(Study.open(spark, data).inputs.read("release_archives"))
    targets = {
        RECORD: Target(f"{folder}/archive_records", [*VERSION_KEY, *RECORD_TYPES]),
        FILE: Target(
            f"{folder}/archive_files", [*FILE_KEY, "archive_id", "released_at"]
        ),
        ARCHIVE: Target(f"{folder}/archive_quarantine", [*ARCHIVE_COLUMNS, "problem"]),
    }
    should_write = (F.col("entry") != ARCHIVE) | F.col("problem").isNotNull()
    write_routed_tables(entries.filter(should_write), F.col("entry"), targets)
    records, files = (
        read_table(spark, targets[entry_type].path) for entry_type in (RECORD, FILE)
    )

    version_window = Window.partitionBy(*FILE_KEY).orderBy("released_at", "archive_id")
    versions = materialize(
        files.select(
            "*",
            F.row_number().over(version_window).alias("version_number"),
            F.lag("archive_id").over(version_window).alias("previous_archive_id"),
            F.lead("archive_id").over(version_window).alias("next_archive_id"),
        )
    )
    # Count each record as +1 in its own version and -1 in the next, so unchanged records sum to 0.
    delta_expr = "stack(2, archive_id, 1, next_archive_id, -1) AS (archive_id, balance)"
    deltas = (
        records.join(
            versions.select(*VERSION_KEY, "next_archive_id"), list(VERSION_KEY)
        )
        .selectExpr(delta_expr, "member_path", *RECORD_TYPES)
        .dropna(subset=["archive_id"])
    )
    changes = sum_by(deltas, records.columns, ["balance"]).filter("balance != 0")
    change_exprs = "greatest(balance, 0) AS added", "greatest(-balance, 0) AS withdrawn"
    changes = write_table(
        changes.selectExpr(*records.columns, *change_exprs), f"{folder}/record_changes"
    )

    totals = sum_by(changes, VERSION_KEY, ["added", "withdrawn"])
    record_count = F.sum(F.col("added") - F.col("withdrawn")).over(version_window)
    return zero_fill_counts(totals, versions, VERSION_KEY).select(
        *versions.drop("next_archive_id").columns,
        record_count.alias("records"),
        (record_count - F.col("added")).alias("kept"),
        "added",
        "withdrawn",
    )


def audit_search_csv_tree(
    spark: SparkSession, data: StudySource, output: str | None = None
) -> DataFrame:
    """Extract releases and report each search file's row count, invalid values and header drift."""
    archives = Study.open(spark, data).inputs.read("release_archives")
    csv_root = f"{resolve_output_folder(spark, output)}/csv_trees/{uuid.uuid4().hex}"
    extract_archives(
        repartition_if_small(archives),
        csv_root,
        "archive_id",
        SEARCH_FILE_PATTERN,
        content="zip_bytes",
    )

    expected_columns = StructType.fromDDL(SCHEMAS["search_records"]).names[1:]
    layout = CsvLayout(expected_columns, HEADER_ALIASES)
    entries = read_event_csvs(
        spark, csv_root, f"*{SEARCH_FILE_SUFFIX}", layout, get_task_count(archives)
    )
    cast_failed = {
        name: null_if_missing(name).isNotNull() & cast_value(name, dtype).isNull()
        for name, dtype in CSV_TYPES.items()
        if dtype != "string"
    }
    header = F.col("header")
    expected_header = F.lit(expected_columns)
    extra_columns = F.filter(header, lambda name: ~name.isin(expected_columns))
    is_reordered = F.array_intersect(header, expected_header) != F.array_intersect(
        expected_header, header
    )
    files = entries.groupBy("source_path").agg(
        F.count_if(F.col("entry") == RECORD).alias("records"),
        F.count_if(cast_failed["searched_at"]).alias("bad_dates"),
        F.count_if(cast_failed["latitude"] | cast_failed["longitude"]).alias(
            "bad_coordinates"
        ),
        F.max(F.array_size(F.array_except(expected_header, header))).alias(
            "missing_columns"
        ),
        F.max(F.array_size(extra_columns)).alias("extra_columns"),
        F.max(is_reordered).alias("reordered"),
    )
    path_parts = F.split("source_path", "/", 2)
    metric_columns = files.drop("source_path").columns
    files = files.withColumns(
        {
            "archive_id": path_parts[0].try_cast("bigint"),
            "member_path": F.url_decode(path_parts[1]),
        }
    )
    return with_police_force(files, "member_path").select(
        *VERSION_KEY, "police_force", *metric_columns
    )


def _parse(archives: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the city forces' search files into entries, casting and normalizing the records."""
    entries = read_zipped_csvs(
        archives.select(*ARCHIVE_COLUMNS, *passthrough_columns, "zip_bytes"),
        SEARCH_FILE_PATTERN,
        CsvLayout(list(CSV_TYPES), HEADER_ALIASES),
        content="zip_bytes",
        parse_only="|".join(FORCES),
    )
    typed = cast_columns(with_police_force(entries, "member_path"), CSV_TYPES)
    return normalize_columns(typed, lower=CASE_INSENSITIVE_LABELS, drop=["header"])


def _get_unreadable_archives(ledger: DataFrame) -> DataFrame:
    return ledger.dropna(subset=["problem"]).select(*ARCHIVE_COLUMNS, "problem")
