"""Retrying tasks that fail after processing their rows, as on executor loss, must not change results."""

import pytest

from beatlens.plans.catalogue import JOBS
from beatlens.plans.study import Study
from beatlens.sources.inputs import Inputs
from tests.support import assert_same_table, fail_first_task_attempt


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("prepare_searches", "search_records"),
        ("ingest_search_archives", "release_archives"),
        ("audit_search_csv_tree", "release_archives"),
    ],
)
def test_retries_do_not_drop_or_duplicate_rows(
    spark, input_folder, study, result, name, table
):
    flaky_inputs = Inputs(
        spark,
        input_folder,
        **{table: fail_first_task_attempt(study.inputs.read(table))}
    )
    assert_same_table(JOBS[name](spark, Study(flaky_inputs)), result(name))
