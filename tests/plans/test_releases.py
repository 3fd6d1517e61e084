import csv
import io
import re
import zipfile
from collections import Counter

import pytest

from beatlens.plans import releases
from beatlens.plans.releases import ReleaseStore
from beatlens.plans.study import Study
from beatlens.sources.inputs import SCHEMAS, Inputs
from beatlens.sources.tables import read_table
from tests.support import make_df, rows, utc, make_zip_bytes

JUNE, JULY, MAY = (
    f"{month}/metropolitan-stop-and-search.csv" for month in ("06", "07", "05")
)
OTHER_MEMBER_PATH = "06/hill-county-stop-and-search.csv"


def make_outcomes_csv(*labels: str) -> str:
    return "Type,Outcome\n" + "".join(f"Person search,{label}\n" for label in labels)


def make_release(
    archive_id: int, feed_id: int, day: int, members: dict[str, str]
) -> tuple:
    return (
        archive_id,
        feed_id,
        "release.zip",
        utc(f"2021-08-{day:02d}"),
        make_zip_bytes(members),
    )


# Synthetic releases that revise, empty and omit files. The latest is deliberately truncated.
RELEASE_HISTORY = [
    make_release(
        9,
        1,
        1,
        {
            JUNE: make_outcomes_csv("Old"),
            JULY: make_outcomes_csv("Gone"),
            MAY: make_outcomes_csv("Kept", "NA"),
        },
    ),
    make_release(
        3,
        1,
        2,
        {
            JUNE: make_outcomes_csv("Tied"),
            JULY: make_outcomes_csv(),
            OTHER_MEMBER_PATH: make_outcomes_csv("Far"),
        },
    ),
    make_release(4, 1, 2, {JUNE: make_outcomes_csv("New", "New")}),
    make_release(5, 2, 1, {JUNE: make_outcomes_csv("Other feed")}),
    (
        6,
        1,
        "release.zip",
        utc("2021-08-09"),
        make_zip_bytes({JUNE: make_outcomes_csv("Lost")})[:-9],
    ),
]
EXPECTED_CURRENT_RECORDS = [
    (4, JUNE, "new"),
    (4, JUNE, "new"),
    (5, JUNE, "other feed"),
    (9, MAY, "kept"),
]
EXPECTED_CURRENT_RECORDS += [(9, MAY, None)]
EXPECTED_FILES = [
    (1, MAY, 9, 2, 1, 1),
    (1, JUNE, 4, 2, 2, 3),
    (1, JULY, 3, 0, 0, 2),
    (2, JUNE, 5, 1, 1, 1),
]


def make_archives_df(records):
    return make_df(SCHEMAS["release_archives"], records)


def make_study(spark, records) -> Study:
    return Study(Inputs(spark, "unused", release_archives=make_archives_df(records)))


def assert_up_to_date(store: ReleaseStore) -> None:
    assert (
        rows(store.records(), "archive_id", "member_path", "outcome")
        == EXPECTED_CURRENT_RECORDS
    )
    assert rows(store.files().drop("released_at")) == EXPECTED_FILES


@pytest.mark.parametrize(
    "loads",
    [[[0, 1, 2, 3, 4, 2]], [[4], [2], [1, 3], [0]], [[], [0, 1], [0, 1], [1, 2, 3, 4]]],
    ids=["at once", "newest first", "overlapping"],
)
def test_store_is_independent_of_load_order_and_batching(spark, tmp_path, loads):
    store = ReleaseStore(spark, str(tmp_path))
    for load in loads:
        store.apply(make_archives_df([RELEASE_HISTORY[index] for index in load]))
    assert_up_to_date(store)
    assert rows(store.quarantine(), "archive_id") == [(6,)]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine"), "archive_id") == [(6,)]
    assert not store.apply(make_archives_df(RELEASE_HISTORY))


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    store = ReleaseStore(spark, str(tmp_path))
    store.apply(make_archives_df(RELEASE_HISTORY[:1]))
    records_before = rows(store.records())

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(releases, "write_table", raise_interrupt)
        store.apply(make_archives_df(RELEASE_HISTORY))
    assert rows(store.records()) == records_before
    store.apply(make_archives_df(RELEASE_HISTORY))
    assert_up_to_date(store)


def test_backlog_is_loaded_in_batches_without_shuffling_archives(
    spark, tmp_path, executed_plans
):
    store = ReleaseStore(spark, f"{tmp_path}/odd [name]")
    plans = "".join(
        executed_plans(
            lambda: store.apply(
                make_archives_df(RELEASE_HISTORY * 2), archives_per_load=3
            )
        )
    )
    assert store.loads == 2
    assert_up_to_date(store)
    assert not re.search(
        r"Exchange.*\n.*(Project|Scan) .*zip_bytes|first\(zip_bytes", plans
    )


def test_files_read_per_load_stay_bounded(spark, tmp_path, monkeypatch):
    store = ReleaseStore(spark, str(tmp_path))
    files_per_load = []

    def read_table_spy(*args):
        table = read_table(*args)
        files_per_load[-1].update(table.inputFiles())
        return table

    monkeypatch.setattr(releases, "read_table", read_table_spy)
    for number in range(1, 21):
        files_per_load.append(set())
        store.apply(
            make_archives_df(
                [
                    make_release(
                        number, 1, number, {JUNE: make_outcomes_csv(f"No {number}")}
                    )
                ]
            )
        )
    assert (len(files_per_load[1]), len(files_per_load[19])) == (1, 3)
    assert rows(store.records(), "outcome") == [("no 20",)]
    assert rows(store.files(), "versions") == [(20,)]


def test_revisions_compare_versions_as_multisets(spark, tmp_path):
    history = [
        make_release(
            7,
            1,
            1,
            {
                JUNE: make_outcomes_csv("A", "A", "A", "NA"),
                OTHER_MEMBER_PATH: make_outcomes_csv("Far"),
            },
        ),
        make_release(
            2,
            1,
            2,
            {JUNE: "Outcome,Type\n" + ",Person search\n".join(["", '"A"', "B", ""])},
        ),
        make_release(3, 1, 2, {JUNE: make_outcomes_csv()}),
        make_release(4, 2, 1, {JUNE: make_outcomes_csv("A")}),
        RELEASE_HISTORY[-1],
    ]
    versions = releases.release_revisions(
        spark, make_study(spark, history), str(tmp_path)
    )
    assert rows(versions.drop("member_path", "released_at")) == [
        (1, 2, 2, 7, 3, 2, 1, 2),
        (1, 3, 3, 2, 0, 0, 0, 3),
        (1, 7, 1, None, 4, 0, 4, 0),
        (2, 4, 1, None, 1, 0, 1, 0),
    ]
    changes = read_table(spark, f"{tmp_path}/record_changes").filter("archive_id = 2")
    assert rows(changes, "outcome", "added", "withdrawn") == [("a", 0, 2), ("b", 1, 0)]
    assert rows(read_table(spark, f"{tmp_path}/archive_quarantine"), "archive_id") == [
        (6,)
    ]


def test_reload_applies_full_backlog(spark):
    reloaded = releases.reload_search_releases(
        spark, make_study(spark, RELEASE_HISTORY)
    )
    assert (
        rows(reloaded, "archive_id", "member_path", "outcome")
        == EXPECTED_CURRENT_RECORDS
    )


# A synthetic CSV with padded, missing and unparseable values, and its columns out of order.
DIRTY_CSV = (
    "Date,Longitude,Latitude,Gender,Camera worn\n"
    ' 2021-07-04T00:05:00+01:00 ,-0.1,"52,5", MALE ,yes\n'
    "not recorded,NA,,,no\n"
)


def test_ingestion_casts_and_cleans_values(spark, tmp_path):
    study = make_study(
        spark,
        [
            make_release(1, 1, 1, {JUNE: DIRTY_CSV, OTHER_MEMBER_PATH: DIRTY_CSV}),
            RELEASE_HISTORY[-1],
        ],
    )
    stored = releases.ingest_search_archives(spark, study, str(tmp_path))
    assert rows(
        stored, "police_force", "searched_at", "longitude", "latitude", "gender"
    ) == [
        ("Metro Police", utc("2021-07-03T23:05"), -0.1, None, "male"),
        ("Metro Police", None, None, None, None),
    ]
    assert rows(read_table(spark, f"{tmp_path}/archive_quarantine"), "archive_id") == [
        (6,)
    ]


def test_audit_reports_schema_drift_and_invalid_values(spark):
    members = {
        MAY: "",
        JUNE: DIRTY_CSV,
        OTHER_MEMBER_PATH: make_outcomes_csv(),
        "notes.txt": "ignored",
    }
    study = make_study(spark, [make_release(1, 1, 1, members), RELEASE_HISTORY[-1]])
    assert rows(releases.audit_search_csv_tree(spark, study)) == [
        (1, MAY, "Metro Police", 0, 0, 0, 15, 0, False),
        (1, OTHER_MEMBER_PATH, None, 0, 0, 0, 13, 0, False),
        (1, JUNE, "Metro Police", 2, 1, 1, 11, 1, True),
    ]


@pytest.mark.parametrize(
    "job",
    [
        releases.ingest_search_archives,
        releases.reload_search_releases,
        releases.audit_search_csv_tree,
    ],
)
def test_returns_empty_table_when_no_archive_is_readable(spark, job):
    assert job(spark, make_study(spark, RELEASE_HISTORY[-1:])).isEmpty()


def test_real_release_row_counts_match_sequential_read(spark, study):
    row_counts, latest_versions = {}, {}
    for archive_id, feed_id, _, released_at, zip_bytes in rows(
        study.inputs.read("release_archives")
    ):
        if not zipfile.is_zipfile(io.BytesIO(zip_bytes)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for path in archive.namelist():
            if path.endswith("stop-and-search.csv"):
                lines = io.StringIO(archive.read(path).decode(), newline="")
                row_counts[archive_id, path] = len(list(csv.DictReader(lines)))
                version = released_at, archive_id
                latest_versions[feed_id, path] = max(
                    latest_versions.get((feed_id, path), version), version
                )
    forces = ("btp", "old-city", "metropolitan")
    in_scope_counts = {
        key: count
        for key, count in row_counts.items()
        if count and any(f in key[1] for f in forces)
    }
    current_keys = {
        (archive_id, path) for (_, path), (_, archive_id) in latest_versions.items()
    }

    def count_rows_by_file(job):
        return Counter(rows(job(spark, study), "archive_id", "member_path"))

    audit = releases.audit_search_csv_tree(spark, study)
    assert {row[:2]: row[3] for row in rows(audit)} == row_counts
    assert count_rows_by_file(releases.ingest_search_archives) == in_scope_counts
    expected = {
        key: count for key, count in in_scope_counts.items() if key in current_keys
    }
    assert count_rows_by_file(releases.reload_search_releases) == expected
    revisions = rows(
        releases.release_revisions(spark, study), *releases.VERSION_KEY, "records"
    )
    assert {row[:2]: row[2] for row in revisions if row[2]} == in_scope_counts
