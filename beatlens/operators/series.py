"""Changes, rolling aggregates and indices for time series with one row per period and no gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import is_true
from beatlens.functions.ratios import relative_change
from beatlens.operators.aggregation import STATISTICS
from beatlens.operators.ranking import top_per_group


def add_period_change(
    series: DataFrame,
    period_col: str,
    value_col: str,
    by: Sequence[str] = (),
    lag: int = 1,
) -> DataFrame:
    """Add the ``difference`` and ``relative_change`` from ``lag`` periods earlier."""
    lagged = F.lag(value_col, lag).over(Window.partitionBy(*by).orderBy(period_col))
    return series.withColumns(
        {
            "difference": F.col(value_col) - lagged,
            "relative_change": relative_change(value_col, lagged),
        }
    )


def add_rolling_total(
    series: DataFrame,
    period_col: str,
    value_col: str,
    into: str,
    by: Sequence[str] = (),
    n: int = 12,
) -> DataFrame:
    """Add the sum of the last ``n`` periods; null unless all of them have a value."""
    return series.withColumn(
        into, _trailing_aggregate(F.sum(value_col), period_col, value_col, by, n)
    )


def add_moving_average(
    series: DataFrame,
    period_col: str,
    value_col: str,
    into: str,
    by: Sequence[str] = (),
    n: int = 6,
) -> DataFrame:
    """Add the unweighted mean of the last ``n`` periods; null unless all of them have a value."""
    return series.withColumn(
        into, _trailing_aggregate(F.avg(value_col), period_col, value_col, by, n)
    )


def index_to_first_period(
    series: DataFrame, period_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``index_value`` and ``change_from_start``, both relative to the first period's value."""
    base_value = F.first(value_col).over(Window.partitionBy(*by).orderBy(period_col))
    return series.withColumns(
        {
            "index_value": F.try_divide(value_col, base_value),
            "change_from_start": relative_change(value_col, base_value),
        }
    )


def compute_average_growth(
    series: DataFrame,
    period_col: str,
    value_col: str,
    by: Sequence[str] = (),
    last_n: int = 12,
    statistic: str = "median",
) -> DataFrame:
    """Compute median or mean ``growth`` per period over the last ``last_n`` relative changes."""
    changes = add_period_change(series, period_col, value_col, by)
    recent_changes = top_per_group(changes, by, [F.desc(period_col)], last_n)
    return recent_changes.groupBy(*by).agg(
        STATISTICS[statistic]("relative_change").alias("growth")
    )


def find_largest_change_since(
    series: DataFrame,
    period_col: str,
    value_col: str,
    by: Sequence[str] = (),
    lookback: int = 5,
) -> DataFrame:
    """Compare each series' latest ``difference`` with its earlier changes.

    ``stands_out`` is true if its magnitude exceeds each of the previous ``lookback`` changes. In
    that case, ``larger_period`` is the most recent period with a larger absolute change, and
    ``largest_on_record`` is true if there is none.
    """
    desc_window = Window.partitionBy(*by).orderBy(F.desc(period_col))
    abs_change = F.abs("difference")
    changes = add_period_change(series, period_col, value_col, by).withColumns(
        {
            "age": F.row_number().over(desc_window) - 1,
            "latest": F.first(abs_change).over(desc_window),
        }
    )
    latest_changes = changes.groupBy(*by).agg(
        F.max(period_col).alias(period_col),
        F.max_by("difference", period_col).alias("difference"),
        F.max(F.when(F.col("age").between(1, lookback), abs_change)).alias("recent"),
        F.max(F.when(abs_change > F.col("latest"), F.col(period_col))).alias("larger"),
    )
    exceeds_recent_max = is_true(abs_change > F.col("recent"))
    return latest_changes.select(
        *by,
        period_col,
        "difference",
        exceeds_recent_max.alias("stands_out"),
        F.when(exceeds_recent_max, F.col("larger")).alias("larger_period"),
        (exceeds_recent_max & F.col("larger").isNull()).alias("largest_on_record"),
    )


def _trailing_aggregate(
    agg_expr: Column, period_col: str, value_col: str, by: Sequence[str], n: int
) -> Column:
    frame = (
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(1 - n, Window.currentRow)
    )
    return F.when(F.count(value_col).over(frame) == n, agg_expr.over(frame))
