"""Shares, per-capita rates and rate disparities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import is_true
from beatlens.functions.ratios import rate_per
from beatlens.operators.aggregation import count_by, total
from beatlens.operators.joins import zero_fill_counts
from beatlens.operators.ranking import deduplicate_by_key


def add_share_of_total(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``share`` of its group and the reciprocal ``one_in``, rounded half to even."""
    group_total = F.sum(value_col).over(Window.partitionBy(*by))
    return counts.withColumns(
        {
            "share": F.try_divide(value_col, group_total),
            "one_in": F.rint(F.try_divide(group_total, value_col)).cast("bigint"),
        }
    )


def compute_population_rates(
    events: DataFrame,
    population: DataFrame,
    strata: Sequence[str],
    report_by: Sequence[str] | None = None,
    weight: str | None = None,
    per: int = 1000,
) -> DataFrame:
    """Compute ``events``, ``people`` and ``rate`` per stratum, or per coarser ``report_by`` group.

    ``population`` has one row per stratum and defines the set of strata. Strata without events are
    kept, as dropping their population would inflate the rates. A null population gives a null rate.
    """
    counts = count_by(events, strata, "events", weight)
    with_population = zero_fill_counts(
        counts, population.select(*strata, "people"), strata
    )
    if report_by is not None:
        total_population = F.when(F.count("people") == F.count("*"), F.sum("people"))
        with_population = with_population.groupBy(*report_by).agg(
            total("events").alias("events"), total_population.alias("people")
        )
    keys = strata if report_by is None else report_by
    return with_population.select(
        *keys, "events", "people", rate_per("events", "people", per).alias("rate")
    )


def compare_to_overall(
    rates: DataFrame, by: Sequence[str] = (), per: int = 1000
) -> DataFrame:
    """Add the pooled ``overall_rate`` and each row's ``relative_rate`` and ``above_overall``."""
    window = Window.partitionBy(*by)
    pooled_rate = rate_per(
        F.sum("events").over(window), F.sum("people").over(window), per
    )
    return rates.withColumn("overall_rate", pooled_rate).withColumns(
        {
            "relative_rate": F.try_divide("rate", "overall_rate"),
            "above_overall": is_true(F.col("rate") > F.col("overall_rate")),
        }
    )


def compare_to_reference(
    rates: DataFrame, group_col: str, baseline: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the baseline's ``reference_rate`` and the ``rate_ratio`` to it, per ``within`` group."""
    baseline_rate = F.max(F.when(F.col(group_col) == baseline, F.col("rate")))
    with_reference = rates.withColumn(
        "reference_rate", baseline_rate.over(Window.partitionBy(*within))
    )
    return with_reference.withColumn(
        "rate_ratio", F.try_divide("rate", "reference_rate")
    )


def find_top_group_consensus(
    rates: DataFrame,
    category_col: str,
    attribute_sets: Sequence[Sequence[str]],
    by: Sequence[str] = (),
    min_count: int = 3,
) -> DataFrame:
    """Find the attribute values shared by the highest-rate strata across categories.

    ``attribute_sets`` is ordered most specific first, and the first set lists all attributes.
    ``agreement`` is ``all`` for the first set shared by every category, else ``most`` for the first
    shared by at least ``min_count``, else ``none``. Returns one row per group, including the shared
    values and the number of matching ``categories``.
    """
    attributes = attribute_sets[0]
    top_strata = deduplicate_by_key(
        rates, [*by, category_col], [F.desc_nulls_last("rate"), *attributes]
    )
    top_strata = top_strata.withColumn(
        "contenders", F.count("*").over(Window.partitionBy(*by))
    )
    grouping_sets = [
        F.struct(
            F.lit(priority).alias("priority"),
            *(
                F.when(F.lit(name in attribute_set), F.col(name)).alias(name)
                for name in attributes
            ),
        )
        for priority, attribute_set in enumerate(attribute_sets)
    ]
    category_counts = (
        top_strata.select(*by, "contenders", "rate", F.inline(F.array(*grouping_sets)))
        .groupBy(*by, "contenders", "priority", *attributes)
        .agg(F.count_if(F.col("rate") > 0).cast("int").alias("categories"))
    )
    is_unanimous = F.col("categories") == F.col("contenders")
    has_consensus = is_unanimous | (F.col("categories") >= min_count)
    order_by = [
        is_unanimous.desc(),
        has_consensus.desc(),
        "priority",
        F.desc("categories"),
        *attributes,
    ]
    return deduplicate_by_key(category_counts, by, order_by).select(
        *by,
        F.when(is_unanimous, "all")
        .when(has_consensus, "most")
        .otherwise("none")
        .alias("agreement"),
        *(
            F.when(has_consensus, F.col(name)).alias(name)
            for name in (*attributes, "categories")
        ),
    )
