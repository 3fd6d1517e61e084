import random
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from beatlens.llm import queries
from beatlens.llm.sharding import find_shard_boundaries, shard_documents, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text


def compute_optimal_capacity(sizes, num_shards):
    @cache
    def compute_min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), compute_min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return compute_min_capacity(0, num_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("seed", "shards", "spread", "parts"),
    [(0, 1, 9, 32), (1, 4, 63, 8), (2, 7, 9, 4), (3, 16, 63, 2)],
)
def test_capacity_is_optimal_regardless_of_summary_granularity(
    spark, seed, shards, spread, parts
):
    rng = random.Random(seed)
    keys = sorted({rng.randrange(-(2**spread), 2**spread) for _ in range(120)})
    groups = [(key, int(rng.paretovariate(1.2) * 10)) for key in keys]
    boundaries = find_shard_boundaries(
        spark.createDataFrame(groups, "key long, size long"), shards, parts
    )
    shard_sizes = [
        sum(n for key, n in groups if start <= key < end)
        for start, end in pairwise([*boundaries, 2**63])
    ]
    group_sizes = [size for _, size in groups]
    assert len(shard_sizes) <= shards and sum(shard_sizes) == sum(group_sizes)
    assert max(shard_sizes) == compute_optimal_capacity(group_sizes, shards)


def test_finds_optimal_boundaries_for_many_shards_in_few_passes(spark, executed_plans):
    groups_df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS key", "1 + id % 997 AS size"
    )
    boundaries = []
    plans = executed_plans(
        lambda: boundaries.extend(find_shard_boundaries(groups_df, 256))
    )
    keys, group_sizes = (
        column.to_pylist() for column in groups_df.toArrow().sort_by("key").columns
    )
    shard_sizes = Counter()
    for key, size in zip(keys, group_sizes, strict=True):
        shard_sizes[bisect_right(boundaries, key)] += size
    reduced_capacity = max(shard_sizes.values()) - 1
    num_shards = 0
    free_space = 0
    for size in group_sizes:
        num_shards, free_space = (
            (num_shards, free_space - size)
            if size <= free_space
            else (num_shards + 1, reduced_capacity - size)
        )
    assert len(shard_sizes) <= 256 < num_shards
    assert len(plans) <= 8


def test_isolates_hot_key_and_balances_remaining_shards(spark, rng):
    hot_text = generate_text(rng, 20)
    texts = [hot_text] * 300 + [generate_text(rng, 20) for _ in range(700)]
    rows = shard_documents(documents(spark, texts), 8).collect()
    (hot_shard,) = {row.shard for row in rows if row.text == hot_text}
    counts = Counter(row.shard for row in rows)
    assert counts.pop(hot_shard) == 300
    assert len(counts) == 7 and max(counts.values()) < 120
    assert_contiguous_slots(rows)


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (None, None),
    ]
    extra_columns = {name: F.lit("mine") for name in ("key", "size", "cell", "shard")}
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    written_rows = write_shards(shard_documents(docs_df, 16), str(tmp_path)).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert len({(row.text, row.shard) for row in written_rows}) == len(EDGE_CASE_TEXTS)
    assert {(row.key, row.size, row.cell) for row in written_rows} == {("mine",) * 3}
    assert_contiguous_slots(written_rows)


def test_empty_table(spark):
    assert shard_documents(documents(spark, []), 4).collect() == []


def test_query_fills_all_shards_evenly(spark, folder):
    rows = queries.balanced_shards(spark, folder).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert set(shard_sizes) == set(range(16))
    assert max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 16
    assert_contiguous_slots(rows)
