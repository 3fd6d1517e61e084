"""Results must be unchanged when tasks fail after processing and retry, as on executor loss."""

import pytest
from pyspark.sql import functions as F

from beatlens.llm.language_model import score_documents
from beatlens.llm.near_duplicates import drop_near_duplicates
from beatlens.llm.packing import pack_documents
from beatlens.llm.sharding import shard_documents
from beatlens.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import documents, collect_sorted, mutate_text, generate_text
from tests.support import fail_first_task_attempt

NUM_ORIGINAL_DOCS = 30
COUNTING_OPERATORS = {
    "packing": pack_documents,
    "sharding": lambda docs_df: shard_documents(docs_df, 4),
    "scoring": lambda docs_df: score_documents(docs_df, F.col("doc_id") % 7 == 0),
}


@pytest.fixture
def texts(rng) -> list[str]:
    """Return unrelated texts plus an exact, near and partial duplicate of the first three, respectively."""
    originals = [generate_text(rng, 200) for _ in range(NUM_ORIGINAL_DOCS)]
    partial_duplicate = " ".join([generate_text(rng, 100), *originals[2].split()[:60]])
    return [
        *originals,
        originals[0],
        mutate_text(rng, originals[1], 1),
        partial_duplicate,
    ]


def test_retries_keep_one_document_per_duplicate_group(spark, texts):
    deduplicated_df = drop_near_duplicates(
        fail_first_task_attempt(documents(spark, texts))
    )
    assert [row.text for row in collect_sorted(deduplicated_df)] == [
        *texts[:NUM_ORIGINAL_DOCS],
        texts[-1],
    ]


def test_retries_do_not_flag_text_as_its_own_duplicate(spark, texts):
    result_df = remove_repeated_substrings(
        fail_first_task_attempt(documents(spark, texts)), max_length=20
    )
    *originals, exact_duplicate, _, partial_duplicate = (
        row.n_removed for row in collect_sorted(result_df)
    )
    assert (originals, exact_duplicate, partial_duplicate) == (
        [0] * NUM_ORIGINAL_DOCS,
        200,
        60,
    )


@pytest.mark.parametrize("name", COUNTING_OPERATORS)
def test_retries_preserve_counts_and_numbering(spark, texts, name):
    docs_df = documents(spark, texts)
    transform = COUNTING_OPERATORS[name]
    actual, expected = (
        sorted(transform(df).collect())
        for df in (fail_first_task_attempt(docs_df), docs_df)
    )
    assert list(map(tuple, actual)) == [pytest.approx(tuple(row)) for row in expected]
