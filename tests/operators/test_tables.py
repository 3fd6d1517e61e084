"""Tests for the join, aggregation and ranking operators."""

import random
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from beatlens.operators import aggregation, joins, ranking
from tests.support import get_final_plan, make_df, rows, values


def test_dimension_is_broadcast_only_within_size_limit(spark, settings):
    settings({joins.BROADCAST_LIMIT_SETTING: "1000"})
    events_df = spark.range(100)
    dimension_df = spark.range(50).withColumn("name", F.lit("x"))
    broadcast_df, sort_merge_df = (
        joins.join_dimension(events_df, dimension_df, ["id"], measured_bytes=n)
        for n in (1000, 1001)
    )
    assert "BroadcastHashJoin" in get_final_plan(broadcast_df)
    assert "SortMergeJoin" in get_final_plan(sort_merge_df)
    assert rows(broadcast_df) == rows(sort_merge_df)
    assert (
        joins.join_dimension(events_df, dimension_df, ["id"], matched_only=True).count()
        == 50
    )


def test_hot_and_null_keys_do_not_skew_partitions_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
            joins.HOT_KEY_SETTING: "1000",
        }
    )
    events_df = spark.range(90_000, numPartitions=40).selectExpr(
        "array(0, NULL, id)[id % 3] AS key"
    )
    dimension_df = spark.range(90_000).selectExpr("id AS key", "id AS value")
    joined_df = joins.join_dimension(
        events_df, dimension_df, ["key"], measured_bytes=2**40
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == joined_df.filter("key <=> value").count() == 90_000
    assert max(partition_sizes) < 9000


def test_join_group_summary_is_null_safe_and_skips_join_without_keys():
    counts_df = make_df("key string, n int", [("a", 1), (None, 2), (None, 3)])
    totals_df = aggregation.count_by(counts_df, ["key"], "total", weight="n")
    assert values(
        joins.join_group_summary(counts_df, totals_df, ["key"]), "total", "n"
    ) == [1, 5, 5]
    overall_df = joins.join_group_summary(
        counts_df, aggregation.count_by(counts_df, [], "total")
    )
    assert values(overall_df, "total") == [3, 3, 3]
    assert "Join" not in get_final_plan(overall_df)
    assert (
        values(
            joins.join_group_summary(counts_df, totals_df.drop("key").limit(0)), "total"
        )
        == [None] * 3
    )


def test_zero_fill_counts_preserves_dimension_nulls():
    counts_df = make_df("area string, n bigint", [("a", 2), ("stray", 7)])
    areas_df = make_df("area string, people double", [("a", 9.0), ("b", None)])
    assert rows(joins.zero_fill_counts(counts_df, areas_df, ["area"])) == [
        ("a", 9.0, 2),
        ("b", None, 0),
    ]
    assert joins.zero_fill_counts(counts_df, areas_df, ["area"], "full").count() == 3
    assert rows(joins.find_missing_members(areas_df, counts_df, ["area"])) == [
        ("b", None)
    ]
    assert rows(joins.union_tables(counts_df, areas_df))[:2] == [
        ("a", 2, None),
        ("a", None, 9.0),
    ]


def test_totals_include_rows_with_null_region():
    counts_df = make_df(
        "region string, kind string, n bigint", [("r", None, 1), (None, None, 4)]
    )
    totals_df = aggregation.add_total_rows(counts_df, "region", "all", ["n"])
    assert rows(totals_df) == [("all", None, 5), ("r", None, 1)]


def test_complete_counts():
    events_df = make_df(
        "region string, kind string", [("a", "x"), ("a", "x"), ("b", None)]
    )
    assert rows(aggregation.complete_counts(events_df, ["region", "kind"])) == [
        ("a", "x", 2),
        ("a", None, 0),
        ("b", "x", 0),
        ("b", None, 1),
    ]


def test_frequency_table():
    frequencies_df = aggregation.frequency_table(
        make_df("level string", ["a", "a", "b", None]), "level"
    )
    assert rows(frequencies_df) == [
        ("a", 2, 0.5, 2 / 3),
        ("b", 1, 0.25, 1 / 3),
        (None, 1, 0.25, None),
    ]


def test_crosstab_with_totals_and_row_shares():
    events_df = make_df(
        "region string, age string", [("r", "old"), (None, "young"), ("r", None)]
    )
    crosstab_df = aggregation.crosstab(
        events_df, "region", "age", ["young", "old"], "all", normalize=True
    )
    assert rows(crosstab_df) == [("all", 0.5, 0.5, 2), ("r", 0.0, 1.0, 1)]


def test_summarize():
    series_df = make_df("step int, n int", [(2, 9), (1, 4), (4, 1), (3, 4)])
    statistics = ["sum", "mean", "median", "min", "max", "distinct", "first", "last"]
    summary_df = aggregation.summarize(
        series_df, [], {name: (name, "n") for name in statistics}, "step"
    )
    assert rows(summary_df) == [(18, 4.5, 4.0, 1, 9, 3, 4, 1)]


def test_rollup_drops_children_without_a_parent():
    counts_df = make_df(
        "borough string, n int", [("a", 1), ("b", 2), ("c", 4), ("d", 8)]
    )
    parents_df = make_df(
        "borough string, region string", [("a", "r"), ("b", "r"), ("c", None)]
    )
    assert rows(
        aggregation.rollup_areas(counts_df, parents_df, "borough", "region", ["n"])
    ) == [("r", 3)]


def test_denominators_exclude_subtotals():
    schema = "sex string, age string, y2022 double"
    female_df = make_df(schema, [("f", "1", 2.5), ("f", "2", 1.0), ("f", "All", 3.5)])
    male_df = make_df(schema, [("m", "1", None)])
    population_df = aggregation.build_denominators(
        [female_df, male_df], "y2022", ["sex"], {"age": ["All"]}
    )
    assert rows(population_df) == [("f", 3.5), ("m", 0.0)]


def test_fiscal_year_totals():
    records = [
        ("2009/10", "5"),
        ("2009/10", " 2.9"),
        ("2010/11", ".."),
        ("Unknown", "7"),
    ]
    totals_df = aggregation.fiscal_year_totals(
        make_df("year string, n string", records), "year", "n"
    )
    assert rows(totals_df) == [(date(2009, 4, 1), 7), (date(2010, 4, 1), 0)]


def test_small_cells_are_suppressed_individually_or_by_group():
    cells_df = make_df("kind string, n int", [("a", 9), ("a", 50), ("b", 10)])
    assert values(aggregation.suppress_small_cells(cells_df, "n"), "n", "n") == [10, 50]
    assert values(
        aggregation.suppress_small_cells(cells_df, "n", by=["kind"]), "n"
    ) == [10]


@pytest.mark.parametrize(
    ("count", "bounds", "kept"), [(40, (1.975, 39.025), 38), (41, (2, 40), 39)]
)
def test_trim_by_quantile(count, bounds, kept):
    trimmed_df = aggregation.trim_by_quantile(
        make_df("n int", range(1, count + 1)), "n"
    )
    assert rows(trimmed_df, "low_bound", "high_bound") == [pytest.approx(bounds)] * kept


@pytest.fixture
def scores():
    return make_df(
        "name string, n int", [("a", 30), ("b", 20), ("c", 20), ("d", 10), ("e", None)]
    )


def test_top_k_supports_top_bottom_and_skip(scores):
    assert values(ranking.top_k(scores, "n", "name", 2), "name") == ["a", "b"]
    assert values(ranking.top_k(scores, "n", "name", 2, "bottom"), "name") == ["d", "c"]
    assert values(ranking.top_k(scores, "n", "name", 1, skip=2), "name") == ["c"]


def test_top_per_group_limits_rows_before_shuffle(scores):
    with_ties_df = ranking.top_per_group(scores, [], [F.desc("n")], 2, ties=True)
    assert values(with_ties_df, "name", "name") == ["a", "b", "c"]
    deduplicated_df = ranking.deduplicate_by_key(scores, ["n"], [F.desc("name")])
    assert values(deduplicated_df, "name", "name") == ["a", "c", "d", "e"]
    assert "Partial" in get_final_plan(deduplicated_df)


def test_add_peer_ranks(scores):
    ranked_df = ranking.add_peer_ranks(scores, "n")
    assert values(ranked_df, "rank_highest", "name") == [1, 2, 2, 4, None]
    assert values(ranked_df, "rank_lowest", "name") == [4, 2, 2, 1, None]


def test_order_levels_respects_pinned_positions(scores):
    ordered_df = ranking.order_levels(
        scores, "name", F.sum("n"), first=["d"], last=["b", "a"]
    )
    assert values(ordered_df, "name", "display_order") == ["d", "c", "e", "b", "a"]


def test_percentile_rank(scores):
    ranks = values(ranking.add_percentile_rank(scores, "n"), "percentile", "name")
    assert ranks == [0, 1 / 3, 1 / 3, 1, None]
    single_value_df = ranking.add_percentile_rank(
        make_df("n double", [5.0, float("nan")]), "n"
    )
    assert rows(single_value_df, "percentile", "bucket") == [(0, 0), (None, None)]


def test_percentile_buckets_are_exact():
    ranked_df = ranking.add_percentile_rank(
        make_df("n int", range(101)), "n", descending=False
    )
    assert values(ranked_df, "bucket", "n") == list(range(101))


def test_running_totals_carry_across_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    keys = ["hot", "hot", "cold", None]
    records = [(rng.choice(keys), i, rng.randrange(4)) for i in range(900)]
    counts_df = make_df("key string, id int, n int", records)
    shares_df = ranking.add_cumulative_share(
        counts_df, "n", [F.desc("n"), "id"], ["key"]
    )
    assert "SinglePartition" not in get_final_plan(shares_df)
    actual = rows(shares_df, "key", "position", "id", "running_value")
    for key in ("hot", "cold", None):
        group = sorted(
            (row for row in records if row[0] == key), key=lambda row: (-row[2], row[1])
        )
        expected = zip((row[1] for row in group), accumulate(row[2] for row in group))
        assert [row[2:] for row in actual if row[0] == key] == list(expected)
