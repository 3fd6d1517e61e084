import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatlens.functions import fitting
from beatlens.functions.distributions import normal_p_value, student_p_value
from beatlens.functions.ratios import Ratio
from tests.support import make_df, values


def student_t_tail_probability(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by Gauss-Legendre integration of the density."""
    start = math.atan(abs(t) / math.sqrt(dof))
    width = min(math.pi / 2 - start, 12 / math.sqrt(dof))
    nodes, weights = np.polynomial.legendre.leggauss(200)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return (
        scale * width * weights @ np.cos(start + width * (nodes + 1) / 2) ** (dof - 1)
    )


def test_normal_p_value_maintains_relative_accuracy():
    z_scores = [
        0.0,
        1e-9,
        0.0014,
        0.0015,
        -0.3,
        1.959964,
        5.0,
        8.8,
        8.9,
        -20.0,
        37.0,
        1e4,
    ]
    actual = values(make_df("z double", [*z_scores, None]), normal_p_value("z"))
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert actual == [
        *(pytest.approx(p_value, rel=1e-11, abs=0) for p_value in expected),
        None,
    ]


def test_student_p_value_maintains_relative_accuracy():
    cases = list(
        product([0.0, 0.01, -1.0, 2.999, 3.001, 12.0], [1, 2, 10, 24, 500, 100_000])
    )
    actual = values(make_df("t double, df bigint", cases), student_p_value("t", "df"))
    assert actual == pytest.approx(
        [student_t_tail_probability(*case) for case in cases], rel=1e-9, abs=0
    )


def test_student_p_value_with_extreme_degrees_of_freedom():
    cases = [(2.0, 10**13), (4.0, 10**13), (2.0, 0), (None, 5), (2.0, None)]
    actual = values(make_df("t double, df bigint", cases), student_p_value("t", "df"))
    normal_p_values = [
        pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-6) for z in (2, 4)
    ]
    assert actual == [*normal_p_values, None, None, None]


def test_ratio_comparison_is_exact_for_large_counts():
    scale = 10**11
    cases = [
        (55, 100, 50, 100),
        (55 * scale + 1, 100 * scale, 50 * scale, 100 * scale),
        (1, 0, 1, 2),
    ]
    assert 55 / 100 - 50 / 100 > 0.05 and Fraction(55 - 50, 100) == Fraction("0.05")
    counts = make_df("a bigint, b bigint, c bigint, d bigint", cases)
    assert values(counts, Ratio("a", "b").exceeds(0.05, Ratio("c", "d"))) == [
        False,
        True,
        None,
    ]


@pytest.mark.parametrize(("count", "span"), [(30, 0.75), (30, 2.0), (600, 0.3)])
def test_local_quadratic_matches_pointwise_weighted_fits(count, span):
    rng = np.random.default_rng(1)
    x = np.sort(rng.uniform(0, 100, count))
    y = rng.normal(size=count)
    expected = []
    for centre in x:
        distances = np.abs(x - centre)
        radius = np.sort(distances)[int(min(span, 1) * count) - 1] * max(span, 1)
        weights = np.where(distances < radius, (1 - (distances / radius) ** 3) ** 3, 0)
        expected.append(np.polyfit(x - centre, y, 2, w=np.sqrt(weights))[-1])
    assert fitting.fit_local_quadratic(x, y, span, 0.95)[0] == pytest.approx(expected)


def test_confidence_band_has_nominal_coverage():
    rng, x = np.random.default_rng(2), np.arange(15.0)
    y_true = 3 + x - 0.1 * x**2
    samples = y_true + rng.normal(size=(1500, 15))
    fits = [fitting.fit_local_quadratic(x, y, 2, 0.95) for y in samples]
    coverage = np.mean([np.abs(fitted - y_true) <= margin for fitted, margin in fits])
    assert coverage == pytest.approx(0.95, abs=0.012)


def test_local_quadratic_requires_three_distinct_x_values():
    fitted, _ = fitting.fit_local_quadratic(
        np.array([1.0, 1, 2, 2]), np.arange(4.0), 2, 0.95
    )
    assert np.isnan(fitted).all()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60))
def test_stl_is_additive_with_periodic_seasonal_component(counts):
    seasonal, trend, remainder = fitting.stl_decompose(np.array(counts, float), 12, 25)
    assert seasonal + trend + remainder == pytest.approx(counts, abs=1e-6)
    assert (seasonal[12:] == seasonal[:-12]).all()
    assert len(counts) > 24 or not seasonal.any()


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 500), min_size=12, max_size=12),
    st.integers(-9, 9),
    st.integers(25, 70),
)
def test_stl_remainder_is_zero_for_linear_trend_plus_seasonality(
    pattern, slope, length
):
    series = np.resize(pattern, length) + slope * np.arange(length) + 1000.0
    assert not fitting.stl_decompose(series, 12, 25)[2].any()


def test_logistic_regression_fits_two_by_two_table():
    design = np.array([[1.0, 0], [1, 1]])
    for scale in (1, 1e10):
        trials = np.array([100.0, 50]) * scale
        successes = np.array([20.0, 25]) * scale
        coefficients, probabilities = fitting.fit_logistic_regression(
            design, trials, successes
        )
        assert np.exp(coefficients) == pytest.approx([0.25, 4])
        assert probabilities == pytest.approx([0.2, 0.5])


@pytest.mark.parametrize(
    ("design", "successes"),
    [
        ([[1, 0], [1, 1]], [0, 50]),
        ([[1, 0], [1, 1]], [20, 0]),
        ([[1, 0], [1, 1]], [50, 50]),
        ([[1, 1], [1, 1]], [20, 25]),
        ([[1, 0, 0], [1, 1, 0], [1, 0, 1], [1, 1, 1]], [0, 20, 30, 50]),
    ],
    ids=["separated", "one empty level", "all hits", "collinear", "separated by a sum"],
)
def test_logistic_regression_returns_nan_without_unique_finite_mle(design, successes):
    trials = np.full(len(design), 50.0)
    coefficients, _ = fitting.fit_logistic_regression(
        np.array(design, float), trials, np.array(successes)
    )
    assert np.isnan(coefficients).all()


@pytest.mark.parametrize("months", [25, 31, 37, 51])
def test_iqr_rule_on_stl_remainder_flags_spikes_but_not_noise(months):
    def flag_outliers(series):
        remainder = fitting.stl_decompose(series, 12, 25)[2]
        q1, q3 = np.quantile(remainder, [0.25, 0.75])
        return (remainder < q1 - 3 * (q3 - q1)) | (remainder > q3 + 3 * (q3 - q1))

    noise = np.random.default_rng(months).poisson(1000, (80, months)).astype(float)
    assert np.mean([flag_outliers(series) for series in noise]) < 0.01
    noise[:, months // 2] += 400
    assert all(flag_outliers(series)[months // 2] for series in noise[:15])
