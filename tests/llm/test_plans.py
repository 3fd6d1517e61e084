"""Query plan tests for complete jobs, including the steps upstream of checkpoints."""

import re

import pytest

from beatlens.llm import queries
from beatlens.llm.near_duplicates import drop_near_duplicates
from beatlens.llm.sharding import shard_documents
from tests.llm.corpus import documents


def judge_pages(spark, folder):
    pages_df = queries.read_corpus_table(spark, folder, "pages")
    return queries.url_verdicts(pages_df, pages_df.where("url LIKE '%/fr/%'"))


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.balanced_shards, judge_pages]
)
def test_sql_operators_avoid_python_udfs_and_repeated_document_scans(
    spark, folder, executed_plans, query
):
    plans = executed_plans(lambda: query(spark, folder).collect())
    plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    assert "FileScan" in plans
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop|html:string", plans
    )
    assert plans.count("documents.parquet") <= 1


def test_sharding_does_not_use_rdd_api(spark, monkeypatch):
    docs_df = documents(spark, ["a", "b"])
    monkeypatch.setattr(
        type(docs_df), "rdd", property(lambda _: pytest.fail("an RDD was asked for"))
    )
    assert {row.shard for row in shard_documents(docs_df, 2).collect()} == {0, 1}


def test_deduplication_skips_text_aggregation_when_ids_are_unique(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, ["a b", "A b", "c"]))
    assert (
        "first(row_text"
        not in deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert sorted(deduplicated_df.collect()) == [(0, "a b"), (2, "c")]
