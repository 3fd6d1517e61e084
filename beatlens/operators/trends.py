"""Linear trends and significance tests using Spark's built-in regression aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, first_match, alias_columns
from beatlens.functions.dates import Period
from beatlens.functions.distributions import student_p_value

SIGNIFICANCE_LEVEL = 0.05
# Variation below this fraction of the total is treated as rounding error.
ROUNDING_TOLERANCE = 1e-14


def fit_linear_trend(
    series: DataFrame,
    x: ColumnLike,
    y: ColumnLike,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
    **extra_aggregates: Column,
) -> DataFrame:
    """Fit each group's least-squares line and test its slope, skipping rows with a null x or y.

    Returns ``points``, ``slope``, ``intercept``, ``std_error``, ``statistic``, ``p_value`` and
    ``direction`` (rising, falling or flat), plus any ``extra_aggregates``. Groups with fewer than
    three points have null estimates. An exact fit has a p-value of 0, or null if its slope is zero.
    """
    moments = series.groupBy(*by).agg(
        F.regr_count(y, x).cast("int").alias("points"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
        *alias_columns(extra_aggregates),
    )
    sxx = F.col("sxx")
    sxy = F.col("sxy")
    syy = F.col("syy")
    slope = F.col("slope")
    thresholded_sxy = F.when(
        F.abs(sxy) > ROUNDING_TOLERANCE * F.sqrt(sxx * syy), sxy
    ).otherwise(0.0)
    rss = syy - slope * sxy
    thresholded_rss = F.when(rss <= ROUNDING_TOLERANCE * syy, 0.0).otherwise(rss)
    is_exact_fit = (F.col("std_error") == 0) & (slope != 0)
    is_significant = F.col("p_value") < alpha
    return (
        moments.withColumn("freedom", F.col("points") - 2)
        .withColumn(
            "slope", F.when(F.col("freedom") > 0, F.try_divide(thresholded_sxy, sxx))
        )
        .withColumn("intercept", F.col("mean_y") - slope * F.col("mean_x"))
        .withColumn(
            "std_error", F.sqrt(F.try_divide(thresholded_rss, F.col("freedom") * sxx))
        )
        .withColumn("statistic", F.try_divide(slope, "std_error"))
        .withColumn(
            "p_value",
            F.when(is_exact_fit, 0.0).otherwise(
                student_p_value("statistic", "freedom")
            ),
        )
        .withColumn(
            "direction",
            first_match(
                [(is_significant & (slope > 0), "rising"), (is_significant, "falling")],
                "flat",
            ),
        )
        .drop("mean_x", "mean_y", "sxx", "sxy", "syy", "freedom")
    )


def fit_share_trend(
    events: DataFrame,
    month_col: str,
    period: Period,
    predicate: Column,
    by: Sequence[str] = (),
    min_annual_change: float = 0.05,
) -> DataFrame:
    """Fit a linear trend to the monthly share of events that satisfy ``predicate``.

    The ``verdict`` is increased or decreased only if the slope is significant and the absolute
    ``annual_slope`` exceeds ``min_annual_change``; otherwise it is unchanged. Months with no events
    are skipped.
    """
    period_events = events.filter(period.holds_day(month_col))
    shares = period_events.groupBy(*by, month_col).agg(
        (F.count_if(predicate) / F.count("*")).alias("y")
    )
    annual_slope = 12 * F.col("slope")
    direction = F.col("direction")
    verdict_cases = [
        ((direction == "rising") & (annual_slope > min_annual_change), "increased"),
        ((direction == "falling") & (annual_slope < -min_annual_change), "decreased"),
    ]
    return fit_linear_trend(
        shares, period.month_number(month_col), "y", by
    ).withColumns(
        {
            "annual_slope": annual_slope,
            "verdict": first_match(verdict_cases, "unchanged"),
        }
    )


def compare_baseline_to_recent(
    series: DataFrame,
    month_col: str,
    value_col: str,
    baseline_period: Period,
    recent_period: Period,
    trend_period: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean monthly value for the ``baseline`` and ``recent`` periods.

    The difference is ``reportable`` only if the trend over ``trend_period`` is significant.
    """
    means = {
        name: F.avg(F.when(period.holds_day(month_col), F.col(value_col)))
        for name, period in (("baseline", baseline_period), ("recent", recent_period))
    }
    month_number = F.when(
        trend_period.holds_day(month_col), trend_period.month_number(month_col)
    )
    trend = fit_linear_trend(series, month_number, value_col, by, **means)
    return trend.withColumn("reportable", F.col("direction") != "flat")
