"""Property-based tests for operator invariants."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatlens.operators import aggregation, concentration, peers, series, trends
from tests.support import make_df, rows

SCHEMA = "key string, step int, n bigint"
KEYS = ("a", "b", None)
tables = st.lists(
    st.tuples(st.sampled_from(KEYS), st.integers(0, 9)), min_size=8, max_size=30
).map(lambda pairs: [(key, step, n) for step, (key, n) in enumerate(pairs)])
property_test_settings = settings(max_examples=4, deadline=None, derandomize=True)

OPERATORS = {
    "frequencies": lambda df, by: aggregation.frequency_table(
        df, "n", by, into="count"
    ),
    "majority": lambda df, by: concentration.flag_majority_areas(
        df, "step", "n", by=by
    ),
    "peer range": lambda df, by: peers.add_peer_range(df, "n", by),
    "largest change": lambda df, by: series.find_largest_change_since(
        df, "step", "n", by
    ),
    "trend": lambda df, by: trends.fit_linear_trend(df, "step", "n", by),
}


@pytest.mark.parametrize("name", OPERATORS)
@property_test_settings
@given(records=tables)
def test_group_result_is_independent_of_other_groups_and_row_order(name, records):
    is_target_group = F.col("key").eqNullSafe(records[0][0])
    all_groups_df = OPERATORS[name](
        make_df(SCHEMA, records[::-1]).repartition(3), ["key"]
    )
    single_group_df = OPERATORS[name](
        make_df(SCHEMA, records).filter(is_target_group).drop("key"), []
    )
    assert rows(all_groups_df.filter(is_target_group).drop("key")) == list(
        map(pytest.approx, rows(single_group_df))
    )


@property_test_settings
@given(records=tables)
def test_shares_sum_to_one_and_total_equals_row_count(records):
    frequencies_df = aggregation.frequency_table(make_df(SCHEMA, records), "key")
    assert sum(share for (share,) in rows(frequencies_df, "share")) == pytest.approx(1)
    totals_df = aggregation.add_total_rows(
        frequencies_df.select("key", "n"), "key", "all", ["n"]
    )
    assert dict(rows(totals_df))["all"] == len(records)
