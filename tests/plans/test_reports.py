"""Test the tables that jobs write to their output folders, and their behaviour on reruns."""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beatlens.functions.dates import Period
from beatlens.operators.validation import ValidationError
from beatlens.plans import editions, lookups, refresh, releases, reports, searches, sql
from beatlens.plans.catalogue import JOBS
from beatlens.plans.records import RECORD_TYPES
from beatlens.plans.study import StoredStudy, Study
from beatlens.sources.inputs import Inputs
from beatlens.sources.tables import read_table, get_table_version
from tests.support import assert_same_table, connect_duckdb, rows


def list_publish_markers(folder) -> set:
    return {path.relative_to(folder) for path in folder.rglob("_published/*.json")}


def test_invalid_records_are_quarantined_unchanged(spark, study, tmp_path):
    counts = [
        searches.prepare_searches(spark, study, str(tmp_path)).count() for _ in range(2)
    ]
    assert counts == [read_table(spark, f"{tmp_path}/searches").count()] * 2
    quarantine = read_table(spark, f"{tmp_path}/quarantine")
    assert quarantine.select(*RECORD_TYPES).exceptAll(study.records).isEmpty()
    failures = quarantine.select(F.explode("failed_rules")).groupBy("col").count()
    report = searches.validate_search_records(spark, study).where("NOT passed")
    assert rows(failures) == rows(report, "rule_name", "violations")


@pytest.mark.parametrize("kept", ["true", "false"], ids=["undated", "empty"])
def test_search_table_is_empty_without_dated_records(spark, study, tmp_path, kept):
    undated = study.records.where(kept).withColumn(
        "searched_at", F.expr("timestamp(NULL)")
    )
    undated = Study(study.inputs, undated)
    assert searches.prepare_searches(spark, undated, str(tmp_path)).isEmpty()
    assert read_table(spark, f"{tmp_path}/quarantine").isEmpty() == (kept == "false")
    with pytest.raises(ValueError, match="no period"):
        reports.monthly_report(spark, StoredStudy.read(study.inputs, str(tmp_path)))


@pytest.mark.parametrize(
    "job", [searches.validate_search_records, searches.prepare_searches]
)
def test_rejects_records_with_wrong_column_type(spark, input_folder, study, job):
    raw_records = study.inputs.read("search_records").withColumn(
        "latitude", F.expr("string(latitude)")
    )
    with pytest.raises(ValidationError, match="latitude"):
        job(spark, Study(Inputs(spark, input_folder, search_records=raw_records)))


def test_annual_report_writes_sections_and_preserves_other_editions(
    spark, study, tmp_path
):
    earlier_study = Study(
        study.inputs, study.records.where("searched_at < '2021-12-20'")
    )
    reports.city_annual_report(spark, earlier_study, str(tmp_path), sections=())
    markers_before = list_publish_markers(tmp_path / "2021_q4")
    headlines = reports.city_annual_report(spark, study, str(tmp_path))
    assert (
        markers_before and list_publish_markers(tmp_path / "2021_q4") == markers_before
    )
    assert rows(read_table(spark, f"{tmp_path}/2022_q1/headlines")) == rows(headlines)
    for name in (section.__name__ for section in reports.CITY_SECTIONS):
        stored = read_table(spark, f"{tmp_path}/2022_q1/{name}")
        assert_same_table(stored, JOBS[name](spark, study))


def test_rerunning_one_region_preserves_other_regions(spark, study, tmp_path):
    all_reports = reports.regional_reports(spark, study, str(tmp_path))
    (region, report_name), *other_regions = rows(
        all_reports, "region_name", "report_name"
    )
    folder = tmp_path / "2022_q1"
    in_region = F.col("region_name") == region
    for section in reports.REGION_SECTIONS:
        stored = read_table(spark, f"{folder}/{report_name}/{section.__name__}")
        assert_same_table(stored, section(spark, study).where(in_region))

    markers_before = [list_publish_markers(folder / name) for _, name in other_regions]
    rerun_report = reports.regional_reports(
        spark, study, str(tmp_path), [region], sections=()
    )
    assert rows(rerun_report) == rows(all_reports.where(in_region))
    assert get_table_version(spark, f"{folder}/{report_name}/headlines") == 2
    assert [
        list_publish_markers(folder / name) for _, name in other_regions
    ] == markers_before
    assert get_table_version(spark, f"{tmp_path}/searches") == 1
    with pytest.raises(ValueError, match="Atlantis"):
        reports.regional_reports(spark, study, str(tmp_path), ["Atlantis"])


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (
            reports.quarterly_report,
            "2020_q3/quarter_headlines",
            "quarter_start = '2020-07-01'",
        ),
        (
            reports.annual_editions_backfill,
            "2020_q3/revised_headlines",
            "edition = '2020_q3'",
        ),
        (reports.monthly_report, "2022_03/headlines", "true"),
    ],
)
def test_each_edition_has_its_own_folder(spark, study, tmp_path, job, table, key):
    result = job(spark, study, str(tmp_path))
    (stored_row,) = rows(read_table(spark, f"{tmp_path}/{table}"))
    assert [stored_row] == rows(result.where(key))


def test_quarterly_report_quarantines_invalid_records(spark, study, expected, tmp_path):
    reports.quarterly_report(spark, study, str(tmp_path))
    invalid_ids = expected["violations"]["record_id"].unique()
    assert read_table(spark, f"{tmp_path}/2022_q1/quarantine").count() == len(
        invalid_ids
    )


def test_backfill_is_empty_with_less_than_a_year_of_records(spark, study):
    recent_study = Study(
        study.inputs, study.records.where("searched_at > '2022-01-15'")
    )
    editions = reports.annual_editions_backfill(spark, recent_study)
    assert (rows(editions), editions.dtypes[0]) == ([], ("edition", "string"))


def test_report_from_releases_matches_report_from_current_records(
    spark, study, input_folder, tmp_path
):
    output = str(tmp_path / "output")
    reference_folder = tmp_path / "stacked"
    report = reports.releases_to_annual_report(spark, study, output)

    shutil.copytree(
        input_folder, reference_folder, ignore=shutil.ignore_patterns("search_records*")
    )
    current_records = releases.reload_search_releases(spark, study, output)
    raw_records = current_records.withColumnRenamed("member_path", "source_path").drop(
        "police_force"
    )
    pq.write_table(raw_records.toArrow(), reference_folder / "search_records.parquet")
    expected = (
        connect_duckdb(reference_folder)
        .sql(sql.load_statement("city_annual_report"))
        .to_arrow_table()
    )
    assert_same_table(report, expected)
    assert get_table_version(spark, f"{output}/releases/ledger") == 1
    assert rows(reports.releases_to_annual_report(spark, study, output)) == rows(report)
    assert get_table_version(spark, f"{output}/release_tables/searches") == 1


def test_resumed_refresh_writes_only_missing_tables(
    spark, study, tmp_path, monkeypatch
):
    def raise_storage_error(_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lookups, "station_places", raise_storage_error)
        refresh.refresh_analysis_tables(spark, study, str(tmp_path))
    markers_before = list_publish_markers(tmp_path)
    summary = rows(refresh.refresh_analysis_tables(spark, study, str(tmp_path)))
    assert {
        path.parts[0] for path in list_publish_markers(tmp_path) - markers_before
    } == {"station_places"}

    assert len(summary) == 7
    for name, row_count, control_total in summary:
        table = JOBS[name](spark, study).toPandas()
        measures = table.filter(["people", "searches"])
        assert row_count == len(table)
        assert control_total == (
            None if measures.empty else pytest.approx(measures.to_numpy().sum())
        )


def test_rebuilds_only_on_input_change_and_reports_need_no_raw_inputs(
    spark, data_root, tmp_path
):
    input_folder = tmp_path / "inputs"
    tables_folder = tmp_path / "tables"
    shutil.copytree(data_root / "sf0.001", input_folder, copy_function=shutil.copyfile)

    def rebuild_stale_tables() -> set[str]:
        markers_before = list_publish_markers(tables_folder)
        refresh.build_report_tables(spark, input_folder, str(tables_folder))
        return {
            str(path.parents[1])
            for path in list_publish_markers(tables_folder) - markers_before
        }

    def rewrite_input(filename: str, transform) -> None:
        pq.write_table(
            transform(pq.read_table(input_folder / filename)), input_folder / filename
        )

    assert {"records", "searches", "quarantine", "maps/wards"} < rebuild_stale_tables()
    assert rebuild_stale_tables() == set()
    rewrite_input(
        "stations.parquet",
        lambda table: table.set_column(1, "station_name", [["New"] * len(table)]),
    )
    assert rebuild_stale_tables() == {"station_places"}
    rewrite_input(
        "search_records.parquet", lambda table: pa.concat_tables([table, table])
    )
    assert rebuild_stale_tables() == {"records", "searches", "quarantine"}

    report = reports.report_from_tables(spark, str(tables_folder), f"{tmp_path}/out")
    annual_count = Study.open(spark, data_root / "sf0.001").year_searches().count()
    citywide = report.where("region_name = 'Citywide'")
    assert rows(citywide, "searches", "top_place") == [(2 * annual_count, "New")]


def test_only_selected_edition_is_written_and_matches_annual_jobs(
    spark, study, tmp_path
):
    findings = editions.quarterly_and_monthly_editions(
        spark, study, str(tmp_path), ["2020_q3"]
    )
    assert rows(findings, "grain", "period_start") == [("quarter", date(2020, 7, 1))]
    assert [folder.name for folder in tmp_path.glob("20*")] == ["2020_q3"]

    in_quarter = Period.quarter_of(date(2020, 7, 1)).holds_time("searched_at")
    quarter_study = Study(study.inputs, study.records.where(in_quarter), study.shelf)
    for name in (
        "demographic_profile",
        "log_rate_model",
        "deprivation_share",
        "top_wards",
    ):
        expected = JOBS[name](spark, quarter_study)
        if "region_name" in expected.columns:
            expected = expected.where("region_name = 'Citywide'").drop("region_name")
        expected = (
            expected.where("count_position <= 12") if name == "top_wards" else expected
        )
        stored = read_table(spark, f"{tmp_path}/2020_q3/quarter_{name}")
        assert_same_table(stored.drop(*editions.EDITION_KEY), expected)
    grid = study.geography.city_grid(1000)
    assert (
        read_table(spark, f"{tmp_path}/2020_q3/quarter_hex_counts").count()
        == grid.count()
    )
    with pytest.raises(ValueError, match="1999_q1"):
        editions.edition_hotspots(spark, study, editions=["1999_q1"])
