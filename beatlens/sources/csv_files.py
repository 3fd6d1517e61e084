"""CSV readers for ZIP archives, directory trees and lookup tables.

Columns are added, dropped and reordered between monthly files. Spark's CSV reader matches columns
by position, so the archive and directory readers parse with Arrow on the executors and match them
by header name. They return strings; ``cast_columns`` trims and casts them in the JVM.

Both readers also emit metadata rows, so that a single pass accounts for empty files and corrupt
archives. The ``entry`` column holds the row type:

* ``record``: one CSV record.
* ``file``: one per file, with its ``header``.
* ``archive``: one per archive, with a ``problem`` if it could not be read.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatlens.functions.columns import quote_names
from beatlens.functions.text import null_if_missing, parse_decimal, parse_timestamp
from beatlens.runtime import materialize
from beatlens.sources.folders import Folder
from beatlens.sources.unpacking import (
    ARCHIVE_ERRORS,
    CsvLayout,
    iter_record_batches,
    iter_csv_chunks,
    extract_member,
    batch_by_size,
    open_archive,
    build_record_batch,
    iter_rows,
    encode_member_path,
    verify_members,
)

RECORD = "record"
FILE = "file"
ARCHIVE = "archive"
CHUNK_CODEC = "zstd"
HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")
PARSERS = {"timestamp": parse_timestamp, "double": parse_decimal}


def read_zipped_csvs(
    archives_df: DataFrame,
    member_pattern: str,
    layout: CsvLayout,
    content: str = "content",
    parse_only: str = "",
) -> DataFrame:
    """Read entries from every archive member whose path matches the ``member_pattern`` regex.

    ``archives_df`` holds one ZIP file per row in ``content``, like a ``binaryFile`` scan. Its other
    columns are copied to every entry. A corrupt archive yields only its ``archive`` entry.
    Members that do not also match ``parse_only`` are checked for corruption but not parsed.

    Members are decompressed once and split into chunks, which are rebalanced before parsing to
    avoid skew from very large archives. Chunks are recompressed while they are buffered until the
    whole archive passes its checksums, and stay compressed through the shuffle.
    """

    def iter_archive_chunks(data: bytes) -> Iterator[tuple]:
        archive, members = open_archive(data, member_pattern)
        verify_members(
            archive, (name for name in members if not re.search(parse_only, name))
        )
        for member in filter(re.compile(parse_only).search, members):
            with archive.open(member) as stream:
                for index, chunk in enumerate(iter_csv_chunks(stream)):
                    yield member, None, index, pa.compress(
                        chunk, CHUNK_CODEC, True
                    ), len(chunk)

    def unzip(rows):
        for *keys, data in rows:
            try:
                chunks, error_message = list(iter_archive_chunks(data)), None
            except ARCHIVE_ERRORS as error:
                chunks, error_message = [], repr(error)
            yield *keys, None, error_message, None, None, None
            yield from ((*keys, *chunk) for chunk in chunks)

    def decompress_chunks(rows):
        for *keys, compressed, size in rows:
            yield *keys, compressed and pa.decompress(
                compressed, size, CHUNK_CODEC, asbytes=True
            )

    passthrough_schema = archives_df.drop(content).schema
    source_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL("member_path string, problem string")]
    )
    chunk_schema = StructType(
        [*source_schema, *StructType.fromDDL("piece int, packed binary, size long")]
    )
    chunks_df = _flat_map(
        archives_df.select(*passthrough_schema.names, content), unzip, chunk_schema
    )
    return _parse_chunks(
        chunks_df.hint("rebalance"), decompress_chunks, source_schema, layout
    )


def extract_archives(
    archives_df: DataFrame,
    root: str,
    folder_column: str,
    member_pattern: str = "",
    content: str = "content",
) -> DataFrame:
    """Extract each readable archive to a subfolder of ``root`` named by its ``folder_column``.

    Executors write the files through Arrow's file systems, so on HDFS they need ``libhdfs``.
    Returns the ``folder_column`` and ``member_path`` of every extracted file.
    """
    Folder(archives_df.sparkSession, root).create()
    root_uri = _to_arrow_uri(archives_df.sparkSession, root)

    def extract(rows):
        fs, base_path = FileSystem.from_uri(root_uri)
        for name, data in rows:
            try:
                archive, members = open_archive(data, member_pattern)
                verify_members(archive, members)
            except ARCHIVE_ERRORS:
                continue
            for member in members:
                extract_member(
                    archive, member, fs, f"{base_path}/{encode_member_path(str(name))}"
                )
                yield name, member

    schema = StructType([archives_df.schema[folder_column]]).add(
        "member_path", "string"
    )
    return materialize(
        _flat_map(archives_df.select(folder_column, content), extract, schema)
    )


def read_event_csvs(
    spark: SparkSession,
    root: str,
    glob: str,
    layout: CsvLayout,
    num_tasks: int | None = None,
) -> DataFrame:
    """Read entries from every non-hidden file under ``root`` whose name matches ``glob``.

    ``source_path`` is relative to ``root``. Listing subfolders and streaming files in chunks are
    distributed over ``num_tasks`` tasks (one per core by default), so there is no limit on file
    count or size. Like ``extract_archives``, this uses Arrow's file systems.
    """
    root_uri, num_tasks = (
        _to_arrow_uri(spark, root),
        num_tasks or spark.sparkContext.defaultParallelism,
    )

    def list_paths(parents_df: DataFrame, recursive: bool) -> DataFrame:
        def list_children(rows):
            fs, base_path = FileSystem.from_uri(root_uri)
            for path, is_file in rows:
                if is_file:
                    yield path, is_file
                    continue
                for entry in fs.get_file_info(
                    FileSelector(f"{base_path}/{path}", False, recursive)
                ):
                    yield entry.path[len(base_path) :].lstrip("/"), entry.is_file

        return _flat_map(parents_df, list_children, parents_df.schema).repartition(
            num_tasks, "source_path"
        )

    def read_chunks(rows):
        fs, base_path = FileSystem.from_uri(root_uri)
        for path, is_file in rows:
            is_match = fnmatchcase(
                path.rpartition("/")[2], glob
            ) and not HIDDEN_PATH_PATTERN.search(path)
            if is_file and is_match:
                with fs.open_input_stream(f"{base_path}/{path}", None) as stream:
                    yield from (
                        (path, *indexed_chunk)
                        for indexed_chunk in enumerate(iter_csv_chunks(stream))
                    )

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS source_path", "false AS is_file"
    )
    paths_df = list_paths(list_paths(root_df, recursive=False), recursive=True)
    return _parse_chunks(
        paths_df, read_chunks, root_df.select("source_path").schema, layout
    )


def cast_value(column: str, data_type: str) -> Column:
    """Cast a text column to string, timestamp or double. Missing or invalid values become null."""
    value = null_if_missing(column)
    return value if data_type == "string" else PARSERS[data_type](value)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the named text columns with ``cast_value``, replacing the originals."""
    return df.withColumns(
        {name: cast_value(name, data_type) for name, data_type in column_types.items()}
    )


def read_lookup(
    spark: SparkSession, source: str | Sequence[tuple], schema: str
) -> DataFrame:
    """Load a lookup table from CSV or literal rows. Fail on a header mismatch or malformed row."""
    if not isinstance(source, str):
        return spark.createDataFrame(source, schema)
    return spark.read.csv(
        source,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )


def _parse_chunks(
    df: DataFrame, load_chunks: Callable, source_schema: StructType, layout: CsvLayout
) -> DataFrame:
    """Parse the CSV chunks that ``load_chunks`` yields for the rows of ``df`` into entries.

    Each chunk holds the ``source_schema`` columns, its index within the file, and its content
    (None for an archive entry).
    """
    metadata_schema = StructType(
        [*source_schema, *StructType.fromDDL("entry string, header array<string>")]
    )
    data_schema = StructType.fromDDL(
        ", ".join(f"{name} string" for name in quote_names(layout.columns))
    )
    metadata_arrow_schema = to_arrow_schema(metadata_schema)
    null_row = pa.Table.from_pylist([{}], to_arrow_schema(data_schema))

    def iter_entries(chunks: Iterable[tuple]) -> Iterator[tuple[tuple, pa.Table]]:
        for *keys, chunk_index, content in chunks:
            if content is None:
                yield (*keys, ARCHIVE, None), null_row
                continue
            header, records = layout.read(content)
            if chunk_index == 0:
                yield (*keys, FILE, header), null_row
            yield (*keys, RECORD, None), records

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_entries(load_chunks(iter_rows(batches)))
        for batch in batch_by_size(
            entries, lambda entry: entry[1].get_total_buffer_size()
        ):
            metadata_rows, tables = zip(*batch)
            metadata_indices = np.repeat(np.arange(len(batch)), list(map(len, tables)))
            columns = (
                build_record_batch(metadata_rows, metadata_arrow_schema)
                .take(metadata_indices)
                .columns
            )
            columns += [
                column.combine_chunks() for column in pa.concat_tables(tables).columns
            ]
            yield pa.record_batch(columns, [*metadata_schema.names, *data_schema.names])

    return df.mapInArrow(parse, StructType([*metadata_schema, *data_schema]))


def _flat_map(
    files_df: DataFrame, transform: Callable, schema: StructType
) -> DataFrame:
    """Flat-map file-level rows by applying ``transform`` to each partition's row iterator."""
    arrow_schema = to_arrow_schema(schema)
    return files_df.mapInArrow(
        lambda batches: iter_record_batches(
            transform(iter_rows(batches)), arrow_schema
        ),
        schema,
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return quote(Folder(spark, path).qualified_path, safe="/:@").replace(
        "s3a://", "s3://", 1
    )
