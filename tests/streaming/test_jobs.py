"""Test that streaming jobs match the batch results when restarted between file deliveries."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from beatlens.operators.joins import BROADCAST_LIMIT_SETTING
from beatlens.plans.catalogue import JOBS
from beatlens.plans.releases import ReleaseStore
from beatlens.plans.study import Study
from beatlens.sources.tables import read_table
from beatlens.streaming import jobs
from tests.plans.test_releases import (
    RELEASE_HISTORY,
    make_archives_df,
    assert_up_to_date,
)
from tests.support import ExpectedTables, assert_same_table, make_raw_records_df, rows


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def study(spark, folder):
    return Study.open(spark, folder)


@pytest.fixture
def replay(spark, tmp_path):
    """Stream files in two runs, simulating a crash just before a micro-batch commit in between."""

    def run(table_name: str, arrow_tables: list, start_query) -> str:
        landing_dir = tmp_path / "landing"
        output_dir = tmp_path / "output"
        landing_dir.mkdir()
        for file_number, arrow_table in enumerate(arrow_tables, 1):
            pq.write_table(arrow_table, landing_dir / f"{file_number}.parquet")
            if file_number in (2, len(arrow_tables)):
                for commit_file in output_dir.glob("*_progress/commits/*1*"):
                    commit_file.unlink()
                stream_df = jobs.read_input_stream(
                    spark, str(landing_dir), table_name, files_per_batch=1
                )
                start_query(stream_df, str(output_dir)).awaitTermination()
        return str(output_dir)

    return run


@pytest.fixture
def follow(replay, folder, study):
    """Stream the records with every month split over all files, so that most rows arrive late."""
    records = pq.read_table(folder / "search_records.parquet")
    splits = [records.take(list(range(offset, len(records), 3))) for offset in range(3)]
    return lambda job: replay(
        "search_records", splits, lambda df, output_dir: job(df, study, output_dir)
    )


@pytest.fixture(scope="module")
def expected(folder):
    return ExpectedTables(folder)


def test_streamed_searches_match_batch(spark, expected, study, follow, tmp_path):
    output_dir = follow(partial(jobs.follow_searches, places=["borough_code"]))
    searches_df = jobs.read_streamed_searches(spark, output_dir)
    assert_same_table(searches_df, expected["prepare_searches"])
    study.stored(f"{tmp_path}/batch")
    batch_quarantine_df = read_table(spark, f"{tmp_path}/batch/quarantine")
    assert (
        rows(jobs.read_streamed_quarantine(spark, output_dir))
        == rows(batch_quarantine_df)
        != []
    )

    streamed_study = jobs.load_streamed_study(study.inputs, output_dir)
    for job_name in ("borough_league_table", "monthly_search_series"):
        assert_same_table(JOBS[job_name](spark, streamed_study), expected[job_name])


def test_search_stream_enables_concurrent_writers_in_own_session(
    spark, study, default_writers, tmp_path
):
    make_raw_records_df(months=2, copies=3).write.parquet(f"{tmp_path}/landing")
    stream_df = jobs.read_input_stream(spark, f"{tmp_path}/landing", "search_records")
    query = jobs.follow_searches(stream_df, study, str(tmp_path))
    query.awaitTermination()
    assert jobs.read_streamed_searches(spark, str(tmp_path)).count() == 6
    assert int(query._jsq.sparkSession().conf().get(default_writers)) > 2
    assert spark.conf.get(default_writers, None) is None


def test_monthly_hit_rates_match_batch(spark, expected, follow):
    output_dir = follow(jobs.follow_monthly_hit_rates)
    expected_sql = """
        SELECT month_start, object_group, count(*) AS searches, count(hit) AS known,
            count(*) FILTER (hit) AS hits, avg(hit::INT) AS hit_rate
        FROM placed_searches GROUP BY ALL"""
    actual_df = read_table(spark, f"{output_dir}/monthly_hit_rates")
    assert_same_table(actual_df, expected.query(expected_sql, uses="placed_searches"))


def test_weekly_borough_counts_match_batch_without_broadcast(
    spark, expected, follow, settings
):
    settings({BROADCAST_LIMIT_SETTING: "0"})
    output_dir = follow(jobs.follow_weekly_borough_counts)
    expected_sql = """
        SELECT borough_code, utc_day - dayofweek(utc_day)::INT AS week_start, count(*) AS searches,
            count(*) FILTER (category = 'weapons s60') AS section60_searches,
            max(searched_at) AS latest_search
        FROM placed_searches WHERE borough_code IS NOT NULL GROUP BY ALL"""
    actual_df = read_table(spark, f"{output_dir}/weekly_borough_counts")
    assert_same_table(actual_df, expected.query(expected_sql, uses="placed_searches"))


def test_release_stream_handles_out_of_order_and_duplicate_archives(spark, replay):
    deliveries = [
        [RELEASE_HISTORY[2]],
        [RELEASE_HISTORY[4], RELEASE_HISTORY[1]],
        [RELEASE_HISTORY[0]],
        [RELEASE_HISTORY[3], RELEASE_HISTORY[2]],
    ]
    arrow_tables = [make_archives_df(delivery).toArrow() for delivery in deliveries]
    output_dir = replay("release_archives", arrow_tables, jobs.follow_releases)
    assert_up_to_date(ReleaseStore(spark, f"{output_dir}/releases"))
    assert rows(
        spark.read.parquet(f"{output_dir}/releases/quarantine"), "archive_id"
    ) == [(6,)]
