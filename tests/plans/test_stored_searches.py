"""Reports write their searches without sorting, regardless of how the Spark session was created."""

import re

import pytest

from beatlens.plans.catalogue import JOBS
from beatlens.plans.study import Study
from beatlens.sources.inputs import Inputs
from beatlens.sources.tables import read_table
from tests.support import make_raw_records_df

REPORTS = {
    "city_annual_report": {"sections": ()},
    "regional_reports": {"sections": ()},
    "build_report_tables": {},
    "stored_tables_to_reports": {},
    "quarterly_and_monthly_editions": {"editions": ["2020_q3"]},
}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Return an output folder shared by all reports, so the maps are built only once."""
    return str(tmp_path_factory.mktemp("reports"))


@pytest.mark.parametrize("name", REPORTS)
def test_searches_are_written_without_sorting(
    spark, data_root, default_writers, executed_plans, output, name
):
    records = make_raw_records_df(months=39, copies=2)
    study = Study(Inputs(spark, data_root / "sf0.001", search_records=records))
    plans = executed_plans(lambda: JOBS[name](spark, study, output, **REPORTS[name]))
    (write_plan,) = (
        plan for plan in plans if re.search(r"InsertInto\w+ \S+/searches/v", plan)
    )
    assert "Sort [" not in write_plan
    assert read_table(spark, f"{output}/searches").count() == 78
