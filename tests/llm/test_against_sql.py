"""Compare corpus queries with DuckDB reference SQL on sample tables with added edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatlens.llm import queries, sql
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_table

# Synthetic, deliberately malformed test data.
EDGE_CASE_URLS = [
    None,
    "",
    "org/",
    "x://ORG",
    "x://A.Example.ORG/en/12?x=/es/",
    "://notcom/fr/#/de/",
]
EDGE_CASE_ROWS = {
    "documents": ("doc_id", "text", EDGE_CASE_TEXTS * 2),
    "benchmark": ("item_id", "text", EDGE_CASE_TEXTS),
    "pages": ("page_id", "url", EDGE_CASE_URLS),
    "labels": ("doc_id", "quality", [None]),
}


def judge_pages(spark, folder):
    pages = queries.read_corpus_table(spark, folder, "pages")
    return queries.url_verdicts(pages, pages.filter("url LIKE '%/fr/%'"))


QUERIES = {
    "benchmark_overlap": queries.benchmark_overlap,
    "near_duplicate_components": queries.near_duplicate_components,
    "quality_signals": queries.quality_verdicts,
    "repeated_passages": queries.repeated_passages,
    "unigram_scores": queries.language_model_scores,
    "url_rule_matches": judge_pages,
}


@pytest.fixture(scope="module")
def odd_folder(folder, tmp_path_factory):
    output_folder = tmp_path_factory.mktemp("corpus")
    for name, (key, column, values) in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{folder}/{name}.parquet")
        extra_rows = [{key: -i, column: value} for i, value in enumerate(values, 1)]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(table, output_folder / f"{name}.parquet")
    return str(output_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, odd_folder, name):
    with duckdb.connect() as connection:
        for table in EDGE_CASE_ROWS:
            connection.read_parquet(f"{odd_folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql.load_sql(name)).to_arrow_table()
    assert_same_table(
        QUERIES[name](spark, odd_folder).select(expected.column_names), expected
    )
