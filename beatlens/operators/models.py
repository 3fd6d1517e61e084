"""Regression on categorical factors. Spark reduces the data to sufficient statistics, whose size
depends only on the number of terms, and each group's small system is solved in a single task.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import is_true
from beatlens.functions.distributions import student_p_value
from beatlens.functions.fitting import fit_least_squares, fit_logistic_regression
from beatlens.operators.cleaning import select_cohort
from beatlens.operators.trends import SIGNIFICANCE_LEVEL

INTERCEPT = "intercept"

# Maps each column to its levels, baseline first. Other levels become dummy terms of the same name.
Factors = Mapping[str, Sequence[str]]


def model_terms(factors: Factors) -> dict[str, Column]:
    """Return the intercept and an indicator column for each non-baseline level, keyed by name."""
    terms = {INTERCEPT: F.lit(1.0)}
    for column, (_, *levels) in factors.items():
        if duplicates := terms.keys() & levels:
            raise ValueError(
                f"levels must name their terms uniquely, unlike {sorted(duplicates)}"
            )
        terms |= {level: (F.col(column) == level).cast("double") for level in levels}
    return terms


def log_rate_model(
    rates: DataFrame, rate_col: str, factors: Factors, by: Sequence[str] = ()
) -> DataFrame:
    """Fit an unweighted regression of log rate on the factors per group, using positive rates only.

    Returns each ``term`` with the number of ``observations``, and its ``estimate``, ``std_error``
    and ``p_value``. All three are null if the terms are collinear, the last two for an exact fit.
    """
    terms = model_terms(factors)
    term_names = list(terms)
    num_variables = len(terms) + 1
    is_positive = F.col(rate_col) > 0
    variables = [
        F.when(is_positive, variable) for variable in (*terms.values(), F.log(rate_col))
    ]
    design = rates.select(
        *by, *(value.alias(f"v{index}") for index, value in enumerate(variables))
    )
    pairs = combinations_with_replacement(range(num_variables), 2)
    products = ", ".join(
        f"zeroifnull(sum(v{row} * v{column}))" for row, column in pairs
    )
    sufficient_stats = design.groupBy(*by).agg(
        F.count("v0").alias("observations"),
        F.expr(f"array({products})").alias("products"),
    )

    def solve(products: list[float], observations: int) -> tuple:
        moments = np.zeros((num_variables, num_variables))
        moments[np.triu_indices(num_variables)] = moments.T[
            np.triu_indices(num_variables)
        ] = products
        return term_names, *fit_least_squares(moments, observations)

    fit = _explode_terms(solve, ["estimate", "std_error"], "products", "observations")
    return (
        sufficient_stats.select(*by, "observations", fit)
        .withColumn("statistic", F.try_divide("estimate", "std_error"))
        .withColumn("freedom", F.col("observations") - len(terms))
        .withColumn("p_value", student_p_value("statistic", "freedom"))
        .select(*by, "term", "observations", "estimate", "std_error", "p_value")
    )


def find_dominant_terms(
    coefficients: DataFrame,
    benchmark_terms: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Find each model's ``dominant`` terms: positive, significant and above the benchmark.

    ``benchmark`` is the largest estimate among ``benchmark_terms``. The intercept is never
    dominant.
    """
    term, estimate = F.col("term"), F.col("estimate")
    benchmark = F.max(F.when(term.isin(*benchmark_terms), estimate)).over(
        Window.partitionBy(*by)
    )
    exceeds_benchmark = (estimate > 0) & (estimate > F.col("benchmark"))
    is_dominant = (term != INTERCEPT) & exceeds_benchmark & (F.col("p_value") < alpha)
    return (
        coefficients.withColumn("benchmark", benchmark)
        .groupBy(*by, "benchmark")
        .agg(F.sort_array(F.collect_list(F.when(is_dominant, term))).alias("dominant"))
    )


def fit_outcome_gap_model(
    events: DataFrame,
    hit_col: str,
    group_col: str,
    baseline: str,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
    negligible_range: tuple[float, float] = (0.95, 1.05),
) -> DataFrame:
    """Compare each group's hit rate with the baseline's in a linear probability model.

    With one factor the fit has a closed form based on the group counts. Returns ``known``,
    ``risk_difference``, ``exp_estimate``, ``std_error`` and ``p_value``; a gap is ``significant``
    if it passes the t-test and its exponential lies outside ``negligible_range``.
    """
    cohort = select_cohort(events, not_null=[hit_col, group_col])
    group_rates = cohort.groupBy(*by, group_col).agg(
        F.count("*").alias("known"), (F.count_if(hit_col) / F.count("*")).alias("rate")
    )
    model_window = Window.partitionBy(*by)
    known, rate = F.col("known"), F.col("rate")
    is_baseline = F.col(group_col) == baseline
    contrasts = group_rates.withColumns(
        {
            "risk_difference": rate
            - F.max(F.when(is_baseline, rate)).over(model_window),
            "weight": 1 / known
            + 1 / F.max(F.when(is_baseline, known)).over(model_window),
            "unexplained": F.sum(known * rate * (1 - rate)).over(model_window),
            "freedom": F.sum(known - 1).over(model_window),
        }
    ).where(~is_baseline)

    residual_variance = F.try_divide(F.nullifzero("unexplained"), "freedom")
    is_material = ~F.col("exp_estimate").between(*negligible_range)
    return (
        contrasts.withColumn("exp_estimate", F.exp("risk_difference"))
        .withColumn("std_error", F.sqrt(residual_variance * F.col("weight")))
        .withColumn("statistic", F.try_divide("risk_difference", "std_error"))
        .withColumn("p_value", student_p_value("statistic", "freedom"))
        .withColumn("significant", is_true((F.col("p_value") < alpha) & is_material))
        .drop("rate", "weight", "unexplained", "freedom", "statistic")
    )


def fit_logistic_model(
    events: DataFrame, hit_col: str, factors: Factors, by: Sequence[str] = ()
) -> DataFrame:
    """Fit an unpenalised logistic regression of a boolean outcome on the factors.

    Events are aggregated to one row per combination of levels, so they are read once regardless of
    the number of Newton iterations. Returns each ``term`` with its ``events``, ``hits``,
    ``odds_ratio`` and ``expected_hits``; the last two are null if the likelihood has no unique
    finite maximum.
    """
    terms = model_terms(factors)
    term_names = list(terms)
    cohort = select_cohort(events, include=factors, not_null=[hit_col])
    cell = F.array(
        F.count("*").cast("double"), F.count_if(hit_col).cast("double"), *terms.values()
    )
    cells = cohort.groupBy(*by, *factors).agg(cell.alias("cell"))
    tables = cells.groupBy(*by).agg(
        F.flatten(F.sort_array(F.collect_list("cell"))).alias("cells")
    )

    def solve(values: list[float]) -> tuple:
        table = np.reshape(values, (-1, len(term_names) + 2))
        trials = table[:, 0]
        successes = table[:, 1]
        design = table[:, 2:]
        estimates, probabilities = fit_logistic_regression(design, trials, successes)
        expected = np.where(
            np.isnan(estimates), np.nan, (trials * probabilities) @ design
        )
        return (
            term_names,
            trials @ design,
            successes @ design,
            np.exp(estimates),
            expected,
        )

    fit = _explode_terms(
        solve, ["events", "hits", "odds_ratio", "expected_hits"], "cells"
    )
    return tables.select(*by, fit).withColumns(
        {name: F.col(name).cast("bigint") for name in ("events", "hits")}
    )


def _explode_terms(solve, stat_names: Sequence[str], *input_cols: str) -> Column:
    """Run ``solve`` in an Arrow UDF and explode its terms and statistics into one row per term."""
    fields = ["term", *stat_names]
    row_type = pa.struct(
        [("term", pa.string()), *((name, pa.float64()) for name in stat_names)]
    )
    schema_ddl = ", ".join(["term string", *(f"{name} double" for name in stat_names)])

    @F.arrow_udf(f"array<struct<{schema_ddl}>>")
    def solve_batch(*columns: pa.Array) -> pa.Array:
        solutions = (
            solve(*args) for args in zip(*(column.to_pylist() for column in columns))
        )
        tables = [
            [dict(zip(fields, row)) for row in zip(*solution)] for solution in solutions
        ]
        return pa.array(tables, pa.list_(row_type), from_pandas=True)

    return F.inline(solve_batch(*input_cols))
