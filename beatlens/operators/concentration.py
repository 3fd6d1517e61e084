"""Measures of the spatial concentration of events across areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import is_true
from beatlens.functions.ratios import as_fraction
from beatlens.operators.aggregation import count_by, total
from beatlens.operators.joins import join_group_summary, join_dimension, union_tables
from beatlens.operators.ranking import add_cumulative_share


def flag_majority_areas(
    counts: DataFrame,
    area_col: str,
    value_col: str,
    share: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank areas by descending count, adding the ``add_cumulative_share`` columns and two flags.

    ``in_majority`` is true for the fewest areas that together reach ``share`` of the events, and
    ``tipping_point`` for the first area whose running total strictly exceeds it.
    """
    fraction = as_fraction(share)
    target = F.col("total_value") * fraction.numerator
    running = F.col("running_value") * fraction.denominator
    previous = running - F.col(value_col) * fraction.denominator
    return add_cumulative_share(
        counts, value_col, [F.desc(value_col), F.asc(area_col)], by
    ).withColumns(
        {
            "in_majority": previous < target,
            "tipping_point": (previous <= target) & (running > target),
        }
    )


def compute_concentration(
    counts: DataFrame,
    universe: DataFrame,
    area_col: str,
    value_col: str,
    share: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the smallest fraction of areas with strictly more than ``share`` of the events.

    ``universe`` lists all in-scope areas, including those without events, either globally or keyed
    by a subset of ``by``. Groups with no events in those areas are omitted.

    Areas with equal counts are interchangeable, so this scans a histogram of counts instead of
    sorting the areas. For N events the histogram has fewer than sqrt(2 N) bins.
    """
    fraction = as_fraction(share)
    scope_keys = [key for key in by if key in universe.columns]
    in_scope = counts.join(universe, [*scope_keys, area_col], "left_semi")
    area_counts = count_by(in_scope, [*by, area_col], "each", value_col)
    histogram = _count_histogram(area_counts, F.desc("each"), by).selectExpr(
        "*",
        f"total * {fraction.numerator} div {fraction.denominator} + 1 - before AS shortfall",
    )
    cutoff_bins = histogram.filter("shortfall BETWEEN 1 AND each * areas").selectExpr(
        "*", "areas_before + (shortfall + each - 1) div each AS needed"
    )
    joined = join_group_summary(
        cutoff_bins, count_by(universe, scope_keys, "all_areas"), scope_keys
    )
    return joined.select(
        *by, (F.col("needed") / F.col("all_areas")).alias("concentration")
    )


def deprivation_share(
    counts: DataFrame,
    ranks: DataFrame,
    area_col: str,
    value_col: str,
    max_bucket: int = 50,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's event total, and the count and ``share`` in ``deprived`` areas.

    An area is deprived if its ``bucket`` in ``ranks`` is at most ``max_bucket``. Events with an
    unranked or null area are included in the denominator.
    """
    deprived_count = F.when(is_true(F.col("bucket") <= max_bucket), F.col(value_col))
    return (
        join_dimension(counts, ranks.select(area_col, "bucket"), [area_col])
        .groupBy(*by)
        .agg(total(value_col).alias(value_col), total(deprived_count).alias("deprived"))
        .withColumn("share", F.try_divide("deprived", value_col))
    )


def compare_peaks_to_areas(
    peaks: DataFrame,
    fine: DataFrame,
    coarse: DataFrame,
    coarse_area_col: str,
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each row of ``peaks`` with event counts for fine- and coarse-grained areas.

    ``smaller_areas`` lists the coarse areas with fewer events than the peak. ``quiet_areas`` is the
    number of fine areas, in ascending count order, whose cumulative count is below the peak. Areas
    without events are ignored. A window over the union of the three tables avoids a pairwise join.
    """
    histogram = _count_histogram(
        fine.select(*by, F.col(value_col).alias("each")), F.asc("each"), by
    )
    bin_struct = F.struct("before", "areas_before", "each", "areas")
    combined = union_tables(
        peaks.withColumn("is_peak", F.lit(True)),
        coarse.filter(F.col(value_col) > 0).select(
            *by, value_col, F.col(coarse_area_col).alias("rival")
        ),
        histogram.select(
            *by, F.col("before").alias(value_col), bin_struct.alias("step")
        ),
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(value_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    compared = combined.withColumns(
        {
            "rivals": F.collect_list("rival").over(window),
            "step": F.max("step").over(window),
        }
    )
    area_count_sql = f"step.areas_before + least(step.areas, (`{value_col}` - 1 - step.before) div step.each)"
    return compared.filter("is_peak").select(
        *peaks.columns,
        F.sort_array("rivals").alias("smaller_areas"),
        F.zeroifnull(F.expr(area_count_sql)).alias("quiet_areas"),
    )


def _count_histogram(area_counts: DataFrame, order_by, by: Sequence[str]) -> DataFrame:
    """Count ``areas`` per positive ``each`` value, with area and event totals of preceding bins."""
    histogram = count_by(area_counts.filter("each > 0"), [*by, "each"], "areas")
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    event_count = F.col("each") * F.col("areas")
    return histogram.withColumns(
        {
            "areas_before": F.zeroifnull(F.sum("areas").over(preceding_window)),
            "before": F.zeroifnull(F.sum(event_count).over(preceding_window)),
            "total": F.sum(event_count).over(group_window),
        }
    )
