"""Seasonal decomposition, anomaly detection and smoothing for many series in parallel.

Spark distributes the series across tasks. Series length depends on the number of periods, not on
event volume.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from beatlens.functions.columns import ColumnLike, as_column, first_match, is_true
from beatlens.functions.dates import Period
from beatlens.functions.fitting import fit_local_quadratic, stl_decompose
from beatlens.functions.ratios import Ratio
from beatlens.operators.ranking import rank_within_group


def decompose(
    series: DataFrame,
    period_col: str,
    value_col: str,
    season_length: int,
    by: Sequence[str] = (),
    trend_span: int | None = None,
) -> DataFrame:
    """Decompose each gap-free series into ``season``, ``trend`` and ``remainder`` by robust STL.

    The seasonal component repeats every ``season_length`` periods, and is 0 for a series of at most
    two cycles. The trend is smoothed over ``trend_span`` periods, by default just over two cycles.
    """
    span = trend_span or 2 * season_length + 1
    return _fit_each_series(
        series,
        F.unix_date(period_col),
        value_col,
        by,
        lambda _, y: stl_decompose(y, season_length, span),
        ["season", "trend", "remainder"],
    )


def detect_anomalies(
    series: DataFrame,
    period_col: str,
    value_col: str,
    season_length: int,
    by: Sequence[str] = (),
    trend_span: int | None = None,
    iqr_multiplier: float = 3.0,
    max_share: float = 0.2,
) -> DataFrame:
    """Decompose each series and set ``anomaly`` where the remainder is outside the Tukey fences.

    ``lower_fence`` and ``upper_fence`` lie ``iqr_multiplier`` interquartile ranges beyond the
    quartiles. At most ``max_share`` of a series is flagged, starting with the most extreme periods.
    """
    window = Window.partitionBy(*by)
    remainder = F.col("remainder")
    q1, q3 = (
        F.percentile(remainder, quartile).over(window) for quartile in (0.25, 0.75)
    )
    margin = iqr_multiplier * (q3 - q1)
    with_fences = decompose(
        series, period_col, value_col, season_length, by, trend_span
    ).withColumns({"lower_fence": q1 - margin, "upper_fence": q3 + margin})
    excess = F.greatest(
        F.col("lower_fence") - remainder, remainder - F.col("upper_fence")
    )
    rank = F.row_number().over(window.orderBy(excess.desc(), period_col))
    exceeds_max_share = Ratio(rank, F.count("*").over(window)).exceeds(max_share)
    return with_fences.withColumn("anomaly", (excess > 0) & ~exceeds_max_share)


def summarize_anomalies(
    flagged: DataFrame,
    period_col: str,
    value_col: str,
    current_period: Period,
    by: Sequence[str] = (),
    k: int = 4,
) -> DataFrame:
    """Add ``timing`` and ``anomaly_kind`` labels to the output of ``detect_anomalies``.

    High anomalies get a ``spike_rank`` by the ratio of remainder to value, and the top ``k`` are
    flagged as ``top_spike``.
    """
    is_high = F.col("anomaly") & (F.col("remainder") > 0)
    remainder_share = F.coalesce(
        F.try_divide("remainder", value_col), F.lit(float("inf"))
    )
    labelled = flagged.withColumns(
        {
            "timing": F.when(current_period.holds_day(period_col), "current").otherwise(
                "past"
            ),
            "anomaly_kind": first_match(
                [(is_high, "high"), (F.col("anomaly"), "low")], "none"
            ),
            "spike_rank": rank_within_group(F.when(is_high, remainder_share), by),
        }
    )
    return labelled.withColumn("top_spike", is_true(F.col("spike_rank") <= k))


def compute_trend_features(
    components: DataFrame, period_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute trend features from the output of ``decompose`` (Wang, Smith and Hyndman, 2006).

    ``trend_strength`` is the share of non-seasonal variance explained by the trend. ``linearity``
    is the trend's projection on a centred, unit-length time axis, so its sign gives the direction.
    """
    time_index = F.row_number().over(Window.partitionBy(*by).orderBy(period_col))
    seasonally_adjusted = F.col("trend") + F.col("remainder")
    strength = 1 - F.try_divide(F.var_pop("remainder"), F.var_pop(seasonally_adjusted))
    linearity = F.try_divide(
        F.regr_sxy("trend", "step"), F.sqrt(F.regr_sxx("trend", "step"))
    )
    return (
        components.withColumn("step", time_index)
        .groupBy(*by)
        .agg(
            F.when(strength < 0, 0.0).otherwise(strength).alias("trend_strength"),
            linearity.alias("linearity"),
        )
    )


def loess_smooth(
    series: DataFrame,
    x: ColumnLike,
    y: ColumnLike,
    by: Sequence[str] = (),
    span: float = 0.75,
    confidence: float = 0.95,
) -> DataFrame:
    """Add the local quadratic fit of y on x as ``smooth``, with ``band_low`` and ``band_high``.

    To exclude a row from the fit, set its x or y to null. Excluded rows get null outputs.
    """

    def fit_with_band(
        x_values: np.ndarray, y_values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        fitted, margin = fit_local_quadratic(x_values, y_values, span, confidence)
        return fitted, fitted - margin, fitted + margin

    return _fit_each_series(
        series, x, y, by, fit_with_band, ["smooth", "band_low", "band_high"]
    )


def _fit_each_series(
    series: DataFrame,
    x: ColumnLike,
    y: ColumnLike,
    by: Sequence[str],
    fit_fn: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_cols`` by applying ``fit_fn`` to each group's finite points, sorted by x."""
    input_cols = series.columns

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("_x", "ascending"), ("_y", "ascending")])
        x_values = group["_x"].to_numpy()
        y_values = group["_y"].to_numpy()
        finite_mask = np.isfinite(x_values) & np.isfinite(y_values)
        results = np.full((len(output_cols), group.num_rows), np.nan)
        if finite_mask.any():
            results[:, finite_mask] = fit_fn(
                x_values[finite_mask], y_values[finite_mask]
            )
        output_arrays = [pa.array(values, from_pandas=True) for values in results]
        return pa.table(
            [*group.select(input_cols).columns, *output_arrays],
            names=[*input_cols, *output_cols],
        )

    points = series.withColumns(
        {"_x": as_column(x).cast("double"), "_y": as_column(y).cast("double")}
    )
    output_fields = [StructField(name, DoubleType()) for name in output_cols]
    return points.groupBy(*by).applyInArrow(
        fit_group, StructType([*series.schema.toNullable(), *output_fields])
    )
