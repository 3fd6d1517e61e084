"""Test the query plan properties that the jobs need in order to scale."""

import re

import pytest

from beatlens.plans import searches
from beatlens.plans.catalogue import JOBS
from beatlens.plans.geography import REGION
from beatlens.plans.study import Study
from tests.support import get_final_plan

ANALYSIS_JOBS = [
    name for name, job in JOBS.items() if "output" not in job.__annotations__
]


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_analysis_avoids_cross_joins_python_udfs_and_rescans(result, name):
    plan = get_executed_plan(result(name).select("*"))
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert plan.count("search_records.parquet") <= 1


@pytest.mark.parametrize(
    ("name", "first_day"),
    [
        ("annual_change_by_region", "2019-04-01"),
        ("weapons_power_trends", "2021-03-01"),
        ("neighbourhood_concentration", "2021-04-01"),
        ("nearest_station", "2018-01-01"),
        ("city_annual_report", None),
    ],
)
def test_job_scans_records_once_with_date_filter_pushdown(
    spark, study, executed_plans, name, first_day
):
    plans = executed_plans(lambda: JOBS[name](spark, Study(study.inputs)).collect())
    plans = "".join(re.sub(r"(?s)== Initial Plan ==.*", "", plan) for plan in plans)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plans)
    scans = re.findall(r"FileScan parquet .*search_records.parquet.*", plans)
    last_month_scans = [
        s for s in scans if "<source_path:string,searched_at:timestamp>" in s
    ]
    assert len(last_month_scans) <= 1
    (scan,) = (scan for scan in scans if scan not in last_month_scans)
    assert not first_day or f"GreaterThanOrEqual(searched_at,{first_day}" in scan


def test_locate_searches_does_not_shuffle(spark, study):
    plan = get_final_plan(searches.locate_searches(spark, study))
    assert "hashpartitioning" not in plan
    assert "policing_operation" not in plan


def test_report_year_filter_is_pushed_down(study):
    assert "GreaterThanOrEqual(searched_at,2021-04-01" in get_executed_plan(
        study.year_searches(REGION)
    )


def test_stored_searches_are_partition_pruned_by_year(study, tmp_path):
    plan = get_executed_plan(study.stored(str(tmp_path), REGION).year_searches(REGION))
    assert re.search(r"PartitionFilters: \[[^]]*search_year#\d+ >= 2021", plan)
    assert "Join" not in plan


def test_editions_shuffle_cell_totals_not_coordinates(
    spark, study, executed_plans, tmp_path
):
    job = JOBS["edition_hotspots"]
    plans = "".join(
        executed_plans(lambda: job(spark, study, str(tmp_path), ["2020_q3"]))
    )
    shuffle_keys = " ".join(re.findall(r"Exchange hashpartitioning\(([^)]*)", plans))
    assert "period_start" in shuffle_keys
    assert "longitude" not in shuffle_keys
