"""Hit rates and outcome distributions. A ``hit`` column is boolean, and null when unknown."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, is_true
from beatlens.functions.ratios import WIDE_INTEGER
from beatlens.operators.aggregation import (
    count_by,
    suppress_small_cells,
    trim_by_quantile,
)
from beatlens.operators.joins import join_group_summary, zero_fill_counts
from beatlens.operators.periods import add_periods
from beatlens.operators.ranking import deduplicate_by_key, is_highest
from beatlens.operators.rates import add_share_of_total
from beatlens.operators.smoothing import loess_smooth
from beatlens.runtime import materialize

UnknownPolicy = Literal["exclude", "negative"]
HIT_COUNT_COLUMNS = ("events", "known", "hits")
DENOMINATORS = {"exclude": "known", "negative": "events"}


def hit_aggregates(hit_col: str) -> list[Column]:
    """Return aggregate expressions counting ``events``, ``known`` outcomes and ``hits``."""
    counts = F.count("*"), F.count(hit_col), F.count_if(hit_col)
    return [count.alias(name) for count, name in zip(counts, HIT_COUNT_COLUMNS)]


def hit_counts(
    events: DataFrame, hit_col: str, by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Compute ``hit_aggregates`` per group. Unlike rates, these counts are additive."""
    return events.groupBy(*by).agg(*hit_aggregates(hit_col))


def with_hit_rate(
    counts: DataFrame, unknown: UnknownPolicy = "exclude", into: str = "hit_rate"
) -> DataFrame:
    """Add the hit rate to ``hit_counts``, with unknown outcomes excluded or counted as misses."""
    return counts.withColumn(into, F.try_divide("hits", DENOMINATORS[unknown]))


def hit_rate(
    events: DataFrame,
    hit_col: str,
    by: Sequence[ColumnLike] = (),
    unknown: UnknownPolicy = "exclude",
) -> DataFrame:
    """Compute ``hit_counts`` and ``hit_rate`` per group. Groups with no hits are kept at rate 0."""
    return with_hit_rate(hit_counts(events, hit_col, by), unknown)


def median_hit_rate(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the number of ``rates`` per group and their exact median as ``part / whole``.

    ``counts`` has the ``hit_counts`` of each period. Periods without a known outcome are skipped.
    """
    rate = F.expr(f"struct(hits / known, cast(hits AS {WIDE_INTEGER}) AS hits, known)")
    sorted_rates = F.sort_array(F.collect_list(rate)).alias("sorted")
    group_rates = counts.filter("known > 0").groupBy(*by).agg(sorted_rates)
    lower, upper = (
        F.expr(f"get(sorted, int((size(sorted) - {offset}) div 2))")
        for offset in (1, 0)
    )
    return group_rates.select(
        *by,
        F.size("sorted").alias("rates"),
        (lower.hits * upper.known + upper.hits * lower.known).alias("part"),
        (2 * lower.known.cast(WIDE_INTEGER) * upper.known).alias("whole"),
    )


def outcome_distribution(
    events: DataFrame, category_col: str, outcome_col: str, cells: DataFrame
) -> DataFrame:
    """Compute the count ``n`` and ``share`` of each outcome within each category.

    ``cells`` lists the combinations to report, plus any grouping keys. ``commonest`` flags the
    modal outcome over all events, including those not in ``cells``; ``highest`` and ``lowest``
    flag the categories with the largest and smallest share of that outcome.
    """
    by = cells.drop(category_col, outcome_col).columns
    counts = materialize(count_by(events, cells.columns))
    outcome_totals = count_by(
        counts, [*by, F.col(outcome_col).alias("modal")], weight="n"
    )
    modal_outcomes = deduplicate_by_key(
        outcome_totals, by, [F.desc("n"), "modal"]
    ).drop("n")
    shares = add_share_of_total(
        zero_fill_counts(counts, cells, cells.columns), "n", [*by, category_col]
    )
    is_modal = is_true(F.col(outcome_col) == F.col("modal"))
    modal_share = F.when(is_modal, F.col("share"))
    return join_group_summary(shares, modal_outcomes, by).select(
        *cells.columns,
        "n",
        "share",
        is_modal.alias("commonest"),
        is_highest(modal_share, [category_col], by).alias("highest"),
        is_highest(-modal_share, [category_col], by).alias("lowest"),
    )


def find_implausible_pairs(
    distribution: DataFrame, pairs: DataFrame, count_col: str, minimum: int = 10
) -> DataFrame:
    """Return distribution rows that match ``pairs`` and have a count of at least ``minimum``."""
    return suppress_small_cells(
        distribution.join(pairs, pairs.columns, "left_semi"), count_col, minimum
    )


def weekly_hit_rates(
    events: DataFrame, timestamp_col: str, hit_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute weekly volume and hit rate, trimming each group's top and bottom 2.5% by volume."""
    with_week = add_periods(events, timestamp_col, {"week_start": "week"})
    return trim_by_quantile(
        hit_rate(with_week, hit_col, [*by, "week_start"], "negative"), "events", by
    )


def volume_hit_rate_curve(
    events: DataFrame,
    timestamp_col: str,
    hit_col: str,
    by: Sequence[str] = (),
    span: float = 2.0,
) -> DataFrame:
    """Fit a LOESS curve of hit rate by volume to ``weekly_hit_rates``, with a 95% band."""
    curve = loess_smooth(
        weekly_hit_rates(events, timestamp_col, hit_col, by),
        "events",
        "hit_rate",
        by,
        span,
    )
    return curve.groupBy(*by, "events").agg(
        F.count("*").alias("weeks"),
        *(F.max(name).alias(name) for name in ("smooth", "band_low", "band_high")),
    )
