"""Counts, totals and cross-tabulations."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike
from beatlens.functions.dates import FISCAL_YEAR_FIRST_MONTH
from beatlens.functions.text import parse_count
from beatlens.operators.cleaning import select_cohort
from beatlens.operators.joins import join_group_summary, join_dimension, union_tables
from beatlens.runtime import materialize

STATISTICS = {
    "sum": F.sum,
    "mean": F.avg,
    "median": F.median,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "distinct": F.count_distinct,
}
ORDERED_STATISTICS = {"first": F.min_by, "last": F.max_by}


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_by(
    events: DataFrame,
    keys: Sequence[ColumnLike],
    into: str = "n",
    weight: ColumnLike | None = None,
) -> DataFrame:
    """Count the events per key, or sum their ``weight``."""
    measure = F.count("*") if weight is None else total(weight)
    return events.groupBy(*keys).agg(measure.alias(into))


def sum_by(
    counts: DataFrame, keys: Sequence[ColumnLike], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures by ``keys``, preserving their column names."""
    return counts.groupBy(*keys).agg(*(total(name).alias(name) for name in measures))


def add_total_rows(
    counts: DataFrame, column: str, label: str, measures: Sequence[str]
) -> DataFrame:
    """Add total rows, marked by ``label`` in ``column``, to a table of additive measures.

    Rows where ``column`` is null count towards the total but are omitted from the output.
    """
    keys = counts.drop(column, *measures).columns
    grouped = counts.groupingSets([[column, *keys], keys], column, *keys).agg(
        *(total(name).alias(name) for name in measures),
        (F.grouping(column) == 1).alias("_total"),
    )
    labelled = grouped.withColumn(
        column, F.when(F.col("_total"), label).otherwise(F.col(column))
    )
    return labelled.filter(F.col(column).isNotNull()).drop("_total")


def complete_counts(
    events: DataFrame, keys: Sequence[str], into: str = "n"
) -> DataFrame:
    """Count events for every combination of observed key values, filling missing ones with 0.

    The first key may have high cardinality; the others must be low-cardinality categories.
    """
    counts = materialize(count_by(events, keys, into))
    grid = counts.select(keys[0]).distinct()
    for key in keys[1:]:
        levels = counts.agg(F.collect_set(F.struct(key)).alias("_levels"))
        grid = join_group_summary(grid, levels).select(
            *grid.columns, F.inline("_levels")
        )
    return join_group_summary(grid, counts, keys).fillna(0, [into])


def frequency_table(
    events: DataFrame,
    column: str,
    by: Sequence[str] = (),
    into: str = "n",
    weight: str | None = None,
) -> DataFrame:
    """Return each level's count, ``share`` of all rows and ``valid_share`` of non-null rows."""
    group_window = Window.partitionBy(*by)
    valid_count = F.when(F.col(column).isNotNull(), F.col(into))
    return count_by(events, [*by, column], into, weight).withColumns(
        {
            "share": F.try_divide(into, F.sum(into).over(group_window)),
            "valid_share": F.try_divide(
                valid_count, F.sum(valid_count).over(group_window)
            ),
        }
    )


def crosstab(
    events: DataFrame,
    row_col: str,
    pivot_col: str,
    levels: Sequence[str],
    total_label: str | None = None,
    normalize: bool = False,
) -> DataFrame:
    """Build a zero-filled contingency table with one column per level and a ``total`` column.

    ``total_label`` adds a total row. ``normalize`` returns row shares instead of counts.
    """
    level_counts = [
        F.count_if(F.col(pivot_col) == level).alias(level) for level in levels
    ]
    table = events.groupBy(row_col).agg(
        *level_counts, F.count_if(F.col(pivot_col).isin(*levels)).alias("total")
    )
    if total_label:
        table = add_total_rows(table, row_col, total_label, [*levels, "total"])
    if normalize:
        table = table.withColumns(
            {level: F.try_divide(level, "total") for level in levels}
        )
    return table


def summarize(
    counts: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
    order_by: str | None = None,
) -> DataFrame:
    """Aggregate to one row per group, with each measure given as ``name: (statistic, column)``.

    Supports the statistics in ``STATISTICS``, plus ``first`` and ``last``, which need ``order_by``.
    """

    def build_agg(statistic: str, column: str) -> Column:
        if statistic not in ORDERED_STATISTICS:
            return STATISTICS[statistic](column)
        if order_by is None:
            raise ValueError(f"{statistic!r} needs an order")
        return ORDERED_STATISTICS[statistic](column, order_by)

    return counts.groupBy(*by).agg(
        *(build_agg(*spec).alias(name) for name, spec in measures.items())
    )


def rollup_areas(
    counts: DataFrame,
    hierarchy: DataFrame,
    child: str,
    parent: str,
    measures: Sequence[str],
) -> DataFrame:
    """Roll up measures to parent areas, keeping other keys. Areas with no parent are dropped."""
    mapped = join_dimension(
        counts, hierarchy.select(child, parent), [child], matched_only=True
    )
    keys = [parent, *counts.drop(child, *measures).columns]
    return sum_by(mapped.filter(F.col(parent).isNotNull()), keys, measures)


def build_denominators(
    tables: Sequence[DataFrame],
    year_col: str,
    by: Sequence[ColumnLike],
    subtotals: Mapping[str, Collection[str]],
) -> DataFrame:
    """Union population tables, drop their subtotal rows, and sum one year into ``people``."""
    return count_by(
        select_cohort(union_tables(*tables), exclude=subtotals), by, "people", year_col
    )


def fiscal_year_totals(
    df: DataFrame, label_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum string-typed counts per ``year_start``, parsed from a label like ``2009/10``.

    Rows with an unparseable year are dropped, and unparseable counts are treated as 0.
    """
    year = F.regexp_extract(label_col, r"\A\d{4}", 0).try_cast("int")
    start = F.make_date(year, F.lit(FISCAL_YEAR_FIRST_MONTH), F.lit(1)).alias(
        "year_start"
    )
    return count_by(
        df.filter(year.isNotNull()), [start, *by], value_col, parse_count(value_col)
    )


def suppress_small_cells(
    counts: DataFrame,
    value_col: str,
    minimum: int = 10,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Drop cells below ``minimum``; with ``by``, drop every group that contains such a cell."""
    min_value = (
        F.col(value_col)
        if by is None
        else F.min(value_col).over(Window.partitionBy(*by))
    )
    return (
        counts.withColumn("_least", min_value)
        .filter(F.col("_least") >= minimum)
        .drop("_least")
    )


def trim_by_quantile(
    counts: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    low: float = 0.025,
    high: float = 0.975,
) -> DataFrame:
    """Keep rows between the group's exact quantiles ``low_bound`` and ``high_bound``, inclusive."""
    group_window = Window.partitionBy(*by)
    with_bounds = counts.withColumns(
        {
            "low_bound": F.percentile(value_col, low).over(group_window),
            "high_bound": F.percentile(value_col, high).over(group_window),
        }
    )
    return with_bounds.filter(
        F.col(value_col).between(F.col("low_bound"), F.col("high_bound"))
    )
