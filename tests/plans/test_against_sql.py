"""Verify that every job with a DuckDB SQL statement returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatlens.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from beatlens.operators.validation import ValidationError
from beatlens.plans import searches, sql
from beatlens.plans.study import Study
from beatlens.sources.inputs import Inputs
from tests.support import assert_same_table, connect_duckdb


@pytest.fixture(scope="module")
def tables(request, result):
    """Return a future per selected job. The jobs are small, so run them concurrently for speed."""
    tests = [
        test
        for test in request.session.items
        if getattr(test, "function", None) is test_job
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: result(job).toArrow(), name)
            for name in job_names
        }


@pytest.mark.parametrize("name", sql.list_job_names())
def test_job(tables, expected, name):
    assert_same_table(tables[name].result(), expected[name])


def test_sql_statement_runs_standalone(result, input_folder):
    duckdb_result = connect_duckdb(input_folder).sql(
        sql.load_statement("object_trends")
    )
    assert_same_table(result("object_trends"), duckdb_result.to_arrow_table())


@pytest.mark.parametrize("unrelated", [0, 5000])
def test_duplicate_label_handling_is_size_independent(
    spark, input_folder, expected, unrelated
):
    def build_study(extra_labels_df):
        padding_df = spark.range(unrelated).selectExpr("'outcome'", "string(id)", "'x'")
        label_map_df = labels_df.union(extra_labels_df).union(padding_df)
        return Study(Inputs(spark, input_folder, label_map=label_map_df))

    labels_df = Inputs(spark, input_folder).read("label_map")
    prepared_df = searches.prepare_searches(spark, build_study(labels_df))
    assert_same_table(prepared_df, expected["prepare_searches"])
    conflicting_df = labels_df.limit(1).selectExpr(
        "field_name", "raw_label", "'something else'"
    )
    with pytest.raises(ValidationError, match="several clean labels"):
        searches.prepare_searches(spark, build_study(conflicting_df))


def test_locate_searches_above_broadcast_limit(spark, study, expected, settings):
    settings({BROADCAST_LIMIT_SETTING: "0", HOT_KEY_SETTING: "500"})
    located_df = searches.locate_searches(spark, Study(study.inputs))
    assert_same_table(located_df, expected["locate_searches"])
