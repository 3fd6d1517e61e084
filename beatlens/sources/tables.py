"""Versioned Parquet tables with atomic commits.

Each write goes to a new version folder inside the table's folder and is published by a numbered
commit marker once Spark has finished. Readers find the latest published version by probing a few
marker numbers, without a directory listing. A rerun therefore replaces the table, an interrupted
run leaves the previous version in place, and nothing is ever deleted. Concurrent writers are not
supported. Other tools should read the plain Parquet folder returned by ``get_table_location``.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatlens.functions.columns import quote_names
from beatlens.runtime import with_concurrent_writers
from beatlens.sources.folders import Folder, literal_path

COMMIT_MARKER_DIR = "_published"
ROUTE_COLUMN = "route"
# Each open file buffers a row group in memory, so use small row groups with concurrent writers.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 << 20)}

TableMetadata = Mapping[str, object]


@dataclass(frozen=True)
class Target:
    """An output table for ``write_routed_tables``. ``columns`` defaults to all columns."""

    path: str
    columns: Sequence[str] = ()
    notes: TableMetadata = field(default_factory=dict)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    notes: TableMetadata | None = None,
) -> DataFrame:
    """Replace the table at ``path`` and return the written data. Store ``notes`` as metadata."""
    table = Folder(df.sparkSession, path)
    version = _generate_version_name()
    df.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    _publish_version(table, version, df.schema, notes or {})
    return _read_parquet_folders(df.sparkSession, [f"{path}/{version}"], df.schema)


def write_routed_tables(
    df: DataFrame,
    routing_key: Column,
    targets: Mapping[object, Target],
    partition_by: Sequence[str] = (),
) -> None:
    """Replace several tables in one pass, writing each row to the target for its ``routing_key``.

    List the largest target first. It is written in place while the others are moved, and it is
    published last, so its commit marks the whole write as complete. A target with no rows is
    replaced by an empty table.
    """
    if not targets:
        return
    keys = list(targets)
    tables = {key: Folder(df.sparkSession, targets[key].path) for key in keys}
    version = _generate_version_name()
    primary_folder = Folder(df.sparkSession, f"{tables[keys[0]].path}/{version}")
    routed_df = df.withColumn(
        ROUTE_COLUMN, F.array_position(F.lit(keys), routing_key)
    ).filter(F.col(ROUTE_COLUMN) > 0)
    writer = with_concurrent_writers(routed_df).write.options(**SMALL_ROW_GROUP_OPTIONS)
    writer.partitionBy(ROUTE_COLUMN, *partition_by).parquet(primary_folder.path)

    for route_id, key in reversed(list(enumerate(keys, 1))):
        if route_id > 1 and primary_folder.holds(f"{ROUTE_COLUMN}={route_id}"):
            primary_folder.move(f"{ROUTE_COLUMN}={route_id}", tables[key], version)
        else:
            Folder(df.sparkSession, f"{tables[key].path}/{version}").create()
        schema = StructType(
            [df.schema[name] for name in targets[key].columns or df.columns]
        )
        _publish_version(tables[key], version, schema, targets[key].notes)


def read_table(
    spark: SparkSession, path: str, versions: Sequence[int] = ()
) -> DataFrame:
    """Read the latest published version of a table, or the union of the given versions."""
    table = Folder(spark, path)
    markers = [
        _read_marker(table, number)
        for number in versions or [_find_latest_marker_number(table)]
    ]
    schema = StructType.fromJson(markers[-1]["schema"])
    return _read_parquet_folders(
        spark, [f"{path}/{marker['folder']}" for marker in markers], schema
    )


def read_tables(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several tables with the same schema in a single scan."""
    schema = read_table(spark, paths[0]).schema
    return _read_parquet_folders(
        spark, [get_table_location(spark, path) for path in paths], schema
    )


def get_table_version(spark: SparkSession, path: str) -> int:
    """Return the latest published version number (starting at 1), or 0 if there is none."""
    return _find_latest_marker_number(Folder(spark, path))


def get_table_location(spark: SparkSession, path: str) -> str:
    """Return the Parquet folder of the latest published version."""
    table = Folder(spark, path)
    return f"{path}/{_read_marker(table, _find_latest_marker_number(table))['folder']}"


def get_table_metadata(spark: SparkSession, path: str) -> TableMetadata:
    """Return the metadata of the latest published version, or an empty dict if there is none."""
    table = Folder(spark, path)
    return (
        _read_marker(table, number)["notes"]
        if (number := _find_latest_marker_number(table))
        else {}
    )


def _generate_version_name() -> str:
    return f"v{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _get_marker_path(number: int) -> str:
    return f"{COMMIT_MARKER_DIR}/{number:08d}.json"


def _find_latest_marker_number(table: Folder) -> int:
    def is_marker_missing(number: int) -> bool:
        return not table.holds(_get_marker_path(number))

    upper_bound = 1
    while not is_marker_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_marker_missing
        )
        - 1
    )


def _publish_version(
    table: Folder, version: str, schema: StructType, notes: TableMetadata
) -> None:
    marker = {"folder": version, "schema": schema.jsonValue(), "notes": dict(notes)}
    table.write_text(
        _get_marker_path(_find_latest_marker_number(table) + 1), json.dumps(marker)
    )


def _read_marker(table: Folder, number: int) -> dict:
    if not number:
        raise FileNotFoundError(f"no table has been published at {table.path}")
    return json.loads(table.read_text(_get_marker_path(number)))


def _read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    # Spark's partition discovery only supports a single root path.
    reader = spark.read.schema(schema).option("recursiveFileLookup", len(folders) > 1)
    return reader.parquet(*map(literal_path, folders)).selectExpr(
        *quote_names(schema.names)
    )
