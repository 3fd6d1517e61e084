"""Comparisons of each area against its peers and an overall benchmark."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match
from beatlens.functions.ratios import Ratio, rate_per
from beatlens.operators.aggregation import count_by
from beatlens.operators.joins import zero_fill_counts
from beatlens.operators.ranking import add_peer_ranks

# Label template for a gap above each threshold; the placeholder takes "higher" or "lower".
GAP_GRADES = {0.05: "{}", 0.025: "slightly {}", 0.01: "marginally {}"}


def compare_to_benchmark(
    counts: DataFrame,
    share: Ratio,
    is_benchmark: Column,
    by: Sequence[str] = (),
    gap_labels: Mapping[float, str] = GAP_GRADES,
    default_label: str = "about the same",
) -> DataFrame:
    """Add the group's ``benchmark`` share and a ``comparison`` label describing the gap to it.

    Gaps are compared exactly. The label is null for the benchmark row and for undefined shares.
    """
    window = Window.partitionBy(*by)
    benchmark = Ratio("_benchmark_part", "_benchmark_whole")
    with_benchmark = counts.withColumns(
        {
            name: F.max_by(count, F.when(is_benchmark, 1)).over(window)
            for name, count in zip(benchmark, share)
        }
    )
    cases = [(is_benchmark | share.value.isNull() | benchmark.value.isNull(), None)]
    for threshold, template in sorted(gap_labels.items(), reverse=True):
        cases.append(
            (share.exceeds(threshold, over=benchmark), template.format("higher"))
        )
        cases.append(
            (benchmark.exceeds(threshold, over=share), template.format("lower"))
        )
    comparison_cols = {
        "benchmark": benchmark.value,
        "comparison": first_match(cases, default_label),
    }
    return with_benchmark.withColumns(comparison_cols).drop(*benchmark)


def add_peer_range(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``peer_min``, ``peer_max`` and ``peer_mid`` over the group, excluding the current row.

    A row that holds the group's minimum or maximum gets the second-ranked value instead.
    """

    def get_peer_extreme(sort_order: Column) -> Column:
        window = Window.partitionBy(*by).orderBy(sort_order)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first, second = (
            F.nth_value(value_col, position).over(full_frame) for position in (1, 2)
        )
        return F.when(F.col(value_col) == first, second).otherwise(first)

    with_range = counts.withColumns(
        {
            "peer_min": get_peer_extreme(F.asc_nulls_last(value_col)),
            "peer_max": get_peer_extreme(F.desc_nulls_last(value_col)),
        }
    )
    return with_range.withColumn(
        "peer_mid", (F.col("peer_min") + F.col("peer_max")) / 2
    )


def add_peer_median(
    counts: DataFrame, value_col: str, into: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the group median and an ``above_median`` flag for rows strictly greater than it."""
    with_median = counts.withColumn(
        into, F.median(value_col).over(Window.partitionBy(*by))
    )
    return with_median.withColumn("above_median", F.col(value_col) > F.col(into))


def rank_areas(events: DataFrame, areas: DataFrame, area_col: str) -> DataFrame:
    """Rank ``areas``, which must have a ``people`` column, by ``events`` and ``rate`` per 1,000.

    ``count_position`` is the row number by descending count; ``add_peer_ranks`` ranks the rate.
    """
    area_rates = zero_fill_counts(
        count_by(events, [area_col], "events"), areas, [area_col]
    ).withColumns(
        {
            "rate": rate_per("events", "people"),
            "count_position": F.row_number().over(
                Window.orderBy(F.desc("events"), area_col)
            ),
        }
    )
    return add_peer_ranks(area_rates, "rate")
