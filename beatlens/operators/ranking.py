"""Sorting, ranking and running totals. Every ``order_by`` should end with a tiebreaker."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, as_column, first_match, alias_columns
from beatlens.operators.joins import join_group_summary, join_dimension
from beatlens.runtime import materialize


def top_k(
    df: DataFrame,
    value_col: str,
    tiebreak_col: str,
    k: int,
    end: Literal["top", "bottom"] = "top",
    skip: int = 0,
) -> DataFrame:
    """Return the top or bottom ``k`` rows by ``value_col``, after skipping ``skip`` rows."""
    if end == "top":
        order_by = [F.desc_nulls_last(value_col), F.asc(tiebreak_col)]
    else:
        order_by = [F.asc_nulls_last(value_col), F.desc(tiebreak_col)]
    return df.orderBy(*order_by).offset(skip).limit(k)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int = 1,
    ties: bool = False,
    into: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per group, ranked in ``into``; ``ties`` keeps ties at the cutoff.

    Spark limits each task to ``k`` rows per group before the shuffle, so skewed groups are safe.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*by).orderBy(*order_by)
    )
    top_rows = df.withColumn("_place", rank).filter(F.col("_place") <= k)
    return (
        top_rows.withColumnRenamed("_place", into) if into else top_rows.drop("_place")
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key. Unlike ``dropDuplicates``, this respects a sort order."""
    return top_per_group(df, key_cols, order_by)


def rank_within_group(
    value: ColumnLike, by: Sequence[str] = (), descending: bool = True
) -> Column:
    """Return each row's rank within its group. Ties share the lowest rank; nulls are unranked."""
    score = as_column(value)
    sort_order = score.desc_nulls_last() if descending else score.asc_nulls_last()
    return F.when(
        score.isNotNull(), F.rank().over(Window.partitionBy(*by).orderBy(sort_order))
    )


def is_highest(
    value: ColumnLike, tiebreak_cols: Sequence[str], by: Sequence[str] = ()
) -> Column:
    """Return true for the single row per group with the highest non-null value, else false."""
    score = as_column(value)
    window = Window.partitionBy(*by).orderBy(score.desc_nulls_last(), *tiebreak_cols)
    return score.isNotNull() & (F.row_number().over(window) == 1)


def add_peer_ranks(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_highest`` (descending), ``rank_lowest`` (ascending) and ``peers`` (group size)."""
    return counts.withColumns(
        {
            "rank_highest": rank_within_group(value_col, by),
            "rank_lowest": rank_within_group(value_col, by, descending=False),
            "peers": F.count("*").over(Window.partitionBy(*by)).cast("int"),
        }
    )


def order_levels(
    df: DataFrame,
    category_col: str,
    agg_expr: Column,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per category level, with ``agg_expr`` and a 1-based ``display_order``.

    Levels are sorted by descending aggregate, between those pinned ``first`` and ``last``.
    """
    levels = df.groupBy(*by, category_col).agg(agg_expr)
    pinned_levels = [*enumerate(first, -len(first)), *enumerate(last, 1)]
    priority = first_match(
        [(F.col(category_col) == level, position) for position, level in pinned_levels],
        0,
    )
    window = Window.partitionBy(*by).orderBy(priority, levels[-1].desc(), category_col)
    return levels.withColumn("display_order", F.row_number().over(window))


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, for groups of any size.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned and
    each partition is summed independently, so only the subtotals are combined in a single task.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)

    subtotal_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_frame = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = subtotal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*by, "_slice").agg(
        *alias_columns({f"_{name}": F.sum(value) for name, value in measures.items()})
    )
    offsets = subtotals.select(
        *by,
        "_slice",
        *(
            F.zeroifnull(F.sum(f"_{name}").over(preceding_frame)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(
            F.sum(f"_{name}").over(full_frame).alias(f"total_{name}")
            for name in measures
        ),
    )

    row_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    running_frame = row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.zeroifnull(F.sum(value).over(running_frame))
        for name, value in measures.items()
    }
    return (
        join_group_summary(partitioned, offsets, [*by, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def add_cumulative_share(
    counts: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``position`` and cumulative shares of rows (``row_share``) and value (``running_share``).

    Tied rows accumulate one by one. ``running_value`` and ``total_value`` are kept for exact
    comparisons.
    """
    measures = {"rows": F.lit(1), "value": F.col(value_col)}
    shares = add_running_totals(counts, order_by, measures, by).withColumns(
        {
            "row_share": F.col("running_rows") / F.col("total_rows"),
            "running_share": F.try_divide("running_value", "total_value"),
        }
    )
    return shares.withColumnRenamed("running_rows", "position").drop("total_rows")


def add_percentile_rank(
    df: DataFrame, value_col: str, descending: bool = True
) -> DataFrame:
    """Add ``percentile``, the fraction of other rows ranked strictly ahead, and its ``bucket``.

    The bucket is the ceiling of 100 times that fraction, computed in integer arithmetic so that
    7/100 stays in bucket 7. Null and NaN values are not ranked.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull() & ~F.isnan(value_col))
        .groupBy(value_col)
        .count()
    )
    order_by = [F.desc(value_col) if descending else F.asc(value_col)]
    cumulative_counts = add_running_totals(
        value_counts, order_by, {"rows": F.col("count")}
    ).selectExpr(
        f"`{value_col}`",
        "running_rows - count AS ahead",
        "greatest(total_rows - 1, 1) AS others",
    )
    ranks = cumulative_counts.selectExpr(
        f"`{value_col}`",
        "ahead / others AS percentile",
        "int((100 * ahead + others - 1) div others) AS bucket",
    )
    return join_dimension(df, ranks, [value_col]).select(
        *df.columns, "percentile", "bucket"
    )
