import csv
import io
import json
import zipfile
from collections import Counter

import hypothesis
import pytest
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from beatlens.operators.spatial.shapes import describe_shapes
from beatlens.sources import csv_files, geojson
from beatlens.sources.unpacking import CsvLayout, iter_csv_chunks
from tests.operators.geometry import make_box
from tests.support import make_df, rows, make_zip_bytes

QUOTE = '"'
LAYOUT = CsvLayout(["kind", "age_range"], aliases={"type": "kind"})

# Synthetic files that reproduce formatting issues found in real releases.
CSV_FILES = {
    "a/plain.csv": "Type,Age range\nPerson,10-17\n\nPerson,10-17\n",
    "a/shuffled.csv": '\ufeff"Age-Range",Extra,Type\r\n"1,2",x,"say ""hi""\r\n\r\nagain"\r\n',
    "b/ragged.csv": "Type,Age range\nshort\nlong,1,2,3",
    "b/narrow.csv": "Type\nonly\n",
    "b/empty.csv": "Type,Age range\n",
    "b/skipped.csv.bak": "Type\nnever\n",
}
EXPECTED_RECORDS = [
    ("a/plain.csv", "Person", "10-17"),
    ("a/plain.csv", "Person", "10-17"),
    ("a/shuffled.csv", 'say "hi"\r\n\r\nagain', "1,2"),
    ("b/narrow.csv", "only", None),
    ("b/ragged.csv", "long", "1"),
    ("b/ragged.csv", "short", None),
]
FRAGMENTS = [
    b"a",
    b" ",
    b",",
    b",",
    b'"',
    b"\n",
    b"\r\n",
    b"\r",
    b"\xff",
    "\ufeffé".encode(),
]


def make_archives_df(*contents: bytes):
    return make_df("id int, content binary", enumerate(contents))


def test_zipped_csv_columns_are_mapped_by_header():
    entries_df = csv_files.read_zipped_csvs(
        make_archives_df(make_zip_bytes(CSV_FILES)), r"\.csv$", LAYOUT
    )
    assert (
        rows(entries_df.filter("entry = 'record'"), "member_path", *LAYOUT.columns)
        == EXPECTED_RECORDS
    )
    headers = dict(rows(entries_df.filter("entry = 'file'"), "member_path", "header"))
    assert headers["a/shuffled.csv"] == ["age_range", "extra", "kind"]
    assert "b/empty.csv" in headers


@hypothesis.settings(deadline=None, max_examples=500)
@hypothesis.given(
    st.lists(st.sampled_from(FRAGMENTS)),
    st.sampled_from([b"z", b'z"\n']),
    st.integers(1, 40),
)
def test_chunked_parsing_matches_stdlib_csv_reader(fragments, suffix, chunk_size):
    content = b"\nAge range,Other,Type\r\n" + b"".join(fragments) + suffix
    reader = csv.reader(io.StringIO(content.decode(errors="replace"), newline=""))
    padded_records = [[*record, None, None] for record in reader if record][1:]
    tables = [
        LAYOUT.read(chunk)[1]
        for chunk in iter_csv_chunks(io.BytesIO(content), chunk_size)
    ]
    actual = [
        tuple(record.values()) for table in tables for record in table.to_pylist()
    ]
    assert Counter(actual) == Counter(
        (record[2], record[0]) for record in padded_records
    )


def test_corrupt_archive_yields_no_records():
    # Deliberately corrupted archives: truncated, not a ZIP, and with a corrupt second member.
    valid_zip = make_zip_bytes(
        {"1.csv": "Type\nfirst\n", "2.csv": "Type\nsecond\n"}, zipfile.ZIP_STORED
    )
    corrupt_zips = [valid_zip[:-30], b"", valid_zip.replace(b"second", b"sec0nd")]
    entries_df = csv_files.read_zipped_csvs(make_archives_df(*corrupt_zips), "", LAYOUT)
    assert (
        rows(entries_df.selectExpr("entry", "problem IS NOT NULL"))
        == [("archive", True)] * 3
    )


def test_large_member_is_fully_read_across_multiple_tasks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    kinds = [f'{i}\n"{"x" * 120}"\n' for i in range(40_000)]
    kinds += ["y" * 300_000]
    lines = [f'"{kind.replace(QUOTE, 2 * QUOTE)}",5" blade\n' for kind in kinds]
    content = make_zip_bytes({"big.csv": "\nType,Age range\n" + "".join(lines)})
    entries_df = csv_files.read_zipped_csvs(make_archives_df(content), "", LAYOUT)
    assert rows(entries_df, "entry", "kind") == [
        ("archive", None),
        ("file", None),
        *(("record", kind) for kind in sorted(kinds)),
    ]
    assert entries_df.selectExpr("spark_partition_id()").distinct().count() >= 4


def test_extracted_files_yield_same_records_as_archive(spark, tmp_path):
    root = f"{tmp_path}/a tree"
    manifest_df = csv_files.extract_archives(
        make_archives_df(make_zip_bytes(CSV_FILES), b"cut off"), root, "id"
    )
    assert rows(manifest_df) == [(0, path) for path in sorted(CSV_FILES)]
    entries_df = csv_files.read_event_csvs(spark, f"{root}/0", "*.csv", LAYOUT)
    assert (
        rows(entries_df.filter("entry = 'record'"), "source_path", *LAYOUT.columns)
        == EXPECTED_RECORDS
    )


def test_extraction_prevents_path_traversal_and_hidden_files(spark, tmp_path):
    # Synthetic malicious and edge-case member paths.
    paths = [
        "../../out.csv",
        "/root.csv",
        "_hidden/.x.csv",
        "a//b.csv",
        "c: d+é%41.csv",
    ]
    content = make_zip_bytes(dict.fromkeys(paths, "Type\n"))
    csv_files.extract_archives(make_archives_df(content), f"{tmp_path}/tree", "id")
    assert all(
        file.is_relative_to(tmp_path / "tree/0") for file in tmp_path.rglob("*.csv")
    )
    entries_df = csv_files.read_event_csvs(spark, f"{tmp_path}/tree/0", "*.csv", LAYOUT)
    assert rows(entries_df.selectExpr("url_decode(source_path)")) == sorted(zip(paths))


def test_lookup_header_must_match_schema(spark, tmp_path):
    path = tmp_path / "wards.csv"
    path.write_text('code,name\n007,"St ""A"", North"\n')
    expected = [("007", 'St "A", North')]
    for source in (str(path), expected):
        assert (
            rows(csv_files.read_lookup(spark, source, "code string, name string"))
            == expected
        )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.read_lookup(spark, str(path), "name string, code string").collect()


def test_polygons_and_multipolygons_are_read_into_same_schema(spark, tmp_path):
    polygon = [make_box(0, 0, 9, 9), make_box(1, 1, 2, 2.123456789012)]
    multipolygon = [[make_box(0, 0, 1, 1)]] * 2
    features = [
        {
            "properties": {"name": 'A "Lake"'},
            "geometry": {"type": "Polygon", "coordinates": polygon},
        },
        {
            "geometry": {"coordinates": multipolygon, "type": "MultiPolygon"},
            "properties": {"name": "Île"},
        },
    ]
    path = tmp_path / "layer.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    areas_df = describe_shapes(geojson.read_geojson(spark, str(path), "name string"))
    assert rows(areas_df) == [
        ('A "Lake"', [polygon], 1, 1, 8),
        ("Île", multipolygon, 2, 0, 8),
    ]
