"""Two-sided p-values as SQL expressions, so that hypothesis tests need no Python workers.

Both functions keep their relative accuracy far into the tail. They take column names because the
generated SQL references each argument many times.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTINUED_FRACTION_DEPTH = 40
# Above this the t distribution has converged, while its formula starts to lose precision.
MAX_DEGREES_OF_FREEDOM = 1e9


def normal_p_value(z_score: str) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution.

    Computes erfc(|z| / sqrt 2) by the trapezoidal rule of Matta and Reichel (1971) with step 1/2.
    """
    x = f"(abs(`{z_score}`) / sqrt(2D))"
    x_squared = f"(`{z_score}` * `{z_score}` / 2D)"
    nodes = [(step / 2) ** 2 for step in range(1, 13)]
    series = " + ".join(
        f"{math.exp(-node)!r}D / ({node}D + {x_squared})" for node in nodes
    )
    return F.expr(
        f"""CASE WHEN {x} < 1e-3 THEN 1 - 2 * {x} * (1 - {x_squared} / 3) / sqrt(pi())
            ELSE {x} * exp(-{x_squared}) / pi() * (0.5D / {x_squared} + {series})
                 - if({x} < 2 * pi(), 2 / expm1(4 * pi() * {x}), 0D) END"""
    )


def student_p_value(statistic: str, degrees_of_freedom: str) -> Column:
    """Return the two-sided p-value of ``statistic`` under Student's t distribution.

    Computes the incomplete beta function I(df / (df + t^2); df/2, 1/2). Returns null unless the
    degrees of freedom are positive.
    """
    dof = f"least(double(`{degrees_of_freedom}`), {MAX_DEGREES_OF_FREEDOM}D)"
    half_dof = f"({dof} / 2)"
    odds = f"(`{statistic}` * `{statistic}` / {dof})"
    x = f"(1 / (1 + {odds}))"
    one_minus_x = f"({odds} / (1 + {odds}))"
    scale = f"exp(-{half_dof} * log1p({odds})) * sqrt({one_minus_x} / pi()) * {_gamma_ratio(half_dof)}"
    return F.expr(
        f"""CASE WHEN `{degrees_of_freedom}` > 0 THEN
            if(abs(`{statistic}`) > 3,
               {scale} / {half_dof} / {_beta_continued_fraction(half_dof, "0.5D", x)},
               1 - 2 * {scale} / {_beta_continued_fraction("0.5D", half_dof, one_minus_x)}) END"""
    )


def _gamma_ratio(a: str) -> str:
    """Build SQL for Gamma(a + 1/2) / Gamma(a) via Stirling's series at a + 20 and a recurrence."""
    z = f"({a} + 20)"
    stirling = (
        f"sqrt({z}) * exp(-1 / (8 * {z}) + 1 / (192 * pow({z}, 3))"
        f" - 1 / (640 * pow({z}, 5)) + 17 / (14336 * pow({z}, 7)))"
    )
    recurrence = f"_ratio * ({a} + _k) / ({a} + _k + 0.5D)"
    return f"aggregate(sequence(0, 19), {stirling}, (_ratio, _k) -> {recurrence})"


def _beta_continued_fraction(a: str, b: str, x: str) -> str:
    """Build SQL for the incomplete beta continued fraction (DLMF 8.17.22), evaluated backward."""
    base = f"({a} + 2 * _m)"
    odd_term = f"({a} + _m) * ({a} + {b} + _m) * {x} / ({base} * ({base} + 1))"
    even_term = f"(_m + 1) * ({b} - _m - 1) * {x} / (({base} + 1) * ({base} + 2))"
    recurrence = f"1 - {odd_term} / (1 + {even_term} / _inner)"
    return f"aggregate(sequence({CONTINUED_FRACTION_DEPTH}, 0), 1D, (_inner, _m) -> {recurrence})"
