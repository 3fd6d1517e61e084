"""Headline summary metrics for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import alias_columns
from beatlens.operators.aggregation import sum_by
from beatlens.operators.concentration import compute_concentration
from beatlens.operators.joins import join_group_summary
from beatlens.operators.outcomes import HIT_COUNT_COLUMNS, hit_aggregates


def headline_counts(
    events: DataFrame,
    hit: str,
    category: str,
    area: str,
    by: Sequence[str] = (),
    **other_aggregates: Column,
) -> DataFrame:
    """Compute each group's ``hit_counts`` per category and, in rows flagged ``is_area``, per area.

    Grouping sets produce both in one pass, avoiding the much larger category-by-area table.
    """
    grouped = events.groupingSets([[*by, category], [*by, area]], *by, category, area)
    is_area = (F.grouping(area) == 0).alias("is_area")
    return grouped.agg(*hit_aggregates(hit), is_area, *alias_columns(other_aggregates))


def headline_metrics(
    counts: DataFrame, groups: DataFrame, category: str, universe: DataFrame, area: str
) -> DataFrame:
    """Compute summary metrics for each row of ``groups`` from stored ``headline_counts``.

    Returns ``events``, ``top_category`` and its ``top_share``, ``hit_rate`` among all events,
    ``miss_rate`` among known outcomes, and ``concentration`` within the areas of ``universe``.
    Groups without events get 0 for ``events`` and null for the other metrics.
    """
    by = groups.columns
    events, known, hits = map(F.sum, HIT_COUNT_COLUMNS)
    totals = (
        sum_by(counts.filter("NOT is_area"), [*by, category], HIT_COUNT_COLUMNS)
        .groupBy(*by)
        .agg(
            events.alias("events"),
            F.min_by(category, F.struct(-F.col("events"), category)).alias(
                "top_category"
            ),
            F.try_divide(F.max("events"), events).alias("top_share"),
            F.try_divide(hits, events).alias("hit_rate"),
            F.try_divide(known - hits, known).alias("miss_rate"),
        )
    )
    concentration = compute_concentration(
        counts.filter("is_area"), universe, area, "events", by=by
    )
    return join_group_summary(
        join_group_summary(groups, totals, by), concentration, by
    ).fillna(0, ["events"])
