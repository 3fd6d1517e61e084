"""Executor-side ZIP and CSV helpers. Files are streamed in chunks, each parsed with Arrow."""

import codecs
import csv
import io
import lzma
import re
import shutil
import uuid
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import IO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyarrow.fs import FileSystem

from beatlens.functions.text import snake_case

CHUNK_BYTES = 1 << 20
BATCH_BYTES, BATCH_ITEMS = 4 << 20, 10_000
MAX_FIELD_CHARACTERS = 2**31 - 1
# Matches a CSV record and its line break. A field is quoted only if it starts with a quote.
RECORD_PATTERN = (
    rb"""(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+[\r\n]"""
)
FIRST_RECORD_REGEX = re.compile(rb"[\r\n]*+" + RECORD_PATTERN)
COMPLETE_RECORDS_REGEX = re.compile(rb"(?:" + RECORD_PATTERN + rb")*+")
# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class CsvLayout:
    """The columns to read from CSV files, matched by header name rather than by position."""

    columns: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def column_name(self, raw_name: str) -> str:
        name = snake_case(raw_name)
        return self.aliases.get(name, name)

    def read(self, chunk: bytes) -> tuple[list[str], pa.Table]:
        """Return a chunk's header and records, keeping ``columns`` and null-filling missing ones."""
        text = chunk.decode(errors="replace")
        csv.field_size_limit(MAX_FIELD_CHARACTERS)
        lines = io.StringIO(text, newline="")
        header = [
            self.column_name(name) for name in next(filter(None, csv.reader(lines)), [])
        ]
        return header, self._parse(lines.read(), header, len(header))

    def _parse(self, body: str, header: list[str], num_fields: int) -> pa.Table:
        """Parse records separately for each field count, since Arrow requires a fixed count."""
        ragged_rows = defaultdict(list)

        def collect_ragged_row(record: arrow_csv.InvalidRow) -> str:
            ragged_rows[record.actual_columns].append(record.text)
            return "skip"

        # The line break keeps Arrow from rejecting an empty body or dropping a leading U+FEFF.
        content = f"\n{body}".encode()
        table = arrow_csv.read_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(
                use_threads=False,
                block_size=len(content) + 1,
                column_names=[*header, *[""] * num_fields][:num_fields] or [""],
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=collect_ragged_row
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(self.columns, pa.string()),
                include_columns=self.columns,
                include_missing_columns=True,
            ),
        )
        reparsed_tables = (
            self._parse("\n".join(rows), header, n) for n, rows in ragged_rows.items()
        )
        return pa.concat_tables([table, *reparsed_tables])


def open_archive(
    content: bytes, member_pattern: str
) -> tuple[zipfile.ZipFile, list[str]]:
    """Open a ZIP archive and return it with the names of its matching members."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    file_names = dict.fromkeys(
        name for name in archive.namelist() if name and name[-1] != "/"
    )
    return archive, [name for name in file_names if re.search(member_pattern, name)]


def verify_members(archive: zipfile.ZipFile, members: Iterable[str]) -> None:
    """Verify the members' checksums, raising one of ``ARCHIVE_ERRORS`` on failure."""
    for member in members:
        with archive.open(member) as stream:
            while stream.read(CHUNK_BYTES):
                pass


def iter_csv_chunks(
    stream: IO[bytes], chunk_size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Split a CSV stream at record boundaries into one or more chunks, each with the header."""
    header = b""
    buffer = stream.read(len(codecs.BOM_UTF8) + chunk_size).removeprefix(
        codecs.BOM_UTF8
    )
    while block := stream.read(max(chunk_size, len(buffer) // 2)):
        if not header and (header_match := FIRST_RECORD_REGEX.match(buffer)):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        if header and (end := COMPLETE_RECORDS_REGEX.match(buffer).end()):
            yield header + buffer[:end]
            buffer = buffer[end:]
        buffer += block
    yield header + buffer


def encode_member_path(member: str) -> str:
    """Percent-encode a member's path to prevent path traversal and keep it visible to Spark.

    Leading dots and underscores are encoded to escape ``..`` and hidden file names. So are slashes
    that would make the path absolute or a segment empty. URL-decoding restores the original path.
    """
    encoded = quote(member, safe="/")
    return re.sub(r"(?:^|(?<=/))[._/]", lambda match: f"%{ord(match[0]):02X}", encoded)


def extract_member(
    archive: zipfile.ZipFile, member: str, fs: FileSystem, folder: str
) -> None:
    """Extract a member to ``folder`` via a temporary file, so retries never expose partial files."""
    target = f"{folder}/{encode_member_path(member)}"
    parent = target.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with archive.open(member) as source, fs.open_output_stream(temp_path, None) as sink:
        shutil.copyfileobj(source, sink, CHUNK_BYTES)
    fs.move(temp_path, target)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield rows from Arrow batches, converting one at a time as each may hold a large file."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield [cell.as_py() for cell in cells]


def iter_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of a few megabytes each."""

    def estimate_row_size(row: Sequence) -> int:
        return sum(len(value) for value in row if isinstance(value, bytes | str))

    for batch in batch_by_size(rows, estimate_row_size):
        yield build_record_batch(batch, schema)


def build_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, data_type)
        for values, data_type in zip(zip(*rows), schema.types)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def batch_by_size(items: Iterable, get_size: Callable[..., int]) -> Iterator[list]:
    """Group consecutive items into batches of about ``BATCH_BYTES``, capped at ``BATCH_ITEMS``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= BATCH_BYTES or len(batch) == BATCH_ITEMS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
