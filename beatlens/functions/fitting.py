"""NumPy kernels that fit models after Spark has aggregated the events into a series or matrix.

Input size is bounded by the number of periods or model terms, never by the number of events.
"""

import numpy as np

WEIGHTS_PER_BLOCK = 100_000
ROBUSTNESS_ITERATIONS = 15
# About ten standard deviations of normal noise, in median absolute deviations of its differences.
OUTLIER_SCALE = 10
MAX_NEWTON_STEPS = 50
SIGNIFICANT_BITS = 32
EPSILON = 1e-12


def _fit_local_polynomials(
    x: np.ndarray, y: np.ndarray, span: float, degree: int, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted local polynomial at each x, which must be ascending (Cleveland, 1979).

    The ``span * n`` nearest neighbours get tricube weights; a span above 1 scales the distance to
    the farthest. Returns three rows: the fitted values, their variances per unit noise variance,
    and each point's leverage. All are NaN where too few distinct x values have nonzero weight.
    """
    n = len(x)
    window_size = max(int(min(span, 1) * n + 1e-9), 1)
    window_starts = np.searchsorted((x[: n - window_size] + x[window_size:]) / 2, x)
    is_new_x = np.diff(x, prepend=-np.inf) > 0
    results = np.empty((3, n))
    for indices in np.array_split(
        np.arange(n), 1 + n * window_size // WEIGHTS_PER_BLOCK
    ):
        windows = window_starts[indices, None] + np.arange(window_size)
        offsets = x[windows] - x[indices, None]
        bandwidth = np.abs(offsets).max(axis=1, keepdims=True) * max(span, 1)
        scaled = np.divide(
            offsets, bandwidth, out=np.ones_like(offsets), where=bandwidth > 0
        )
        tricube = (1 - np.abs(scaled) ** 3) ** 3
        sqrt_weights = np.sqrt(tricube * weights[windows])
        design = np.stack(
            [sqrt_weights * scaled**power for power in range(degree + 1)], axis=-1
        )
        influence = np.linalg.pinv(design)[:, 0] * sqrt_weights
        influence[np.count_nonzero(tricube * is_new_x[windows], axis=1) <= degree] = (
            np.nan
        )
        factors = [y[windows], influence, windows == indices[:, None]]
        results[:, indices] = (influence * factors).sum(axis=-1)
    return results


def fit_local_quadratic(
    x: np.ndarray, y: np.ndarray, span: float, confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the local quadratic fit and confidence interval half-width at each ascending x."""
    fitted, variance, leverage = _fit_local_polynomials(
        x, y, span, degree=2, weights=np.ones_like(x)
    )
    dof = np.nansum(1 - 2 * leverage + variance)
    residual_var = np.nansum((y - fitted) ** 2) / dof if dof > 1e-9 else 0.0
    return fitted, _student_quantile(confidence, max(dof, 1.0)) * np.sqrt(
        residual_var * variance
    )


def _student_quantile(confidence: float, dof: float) -> float:
    """Compute the two-sided critical t value by integrating the density in its angular form."""
    angles = np.linspace(0, min(np.pi / 2, 12 / np.sqrt(dof)), 4001)
    density = np.cos((angles[1:] + angles[:-1]) / 2) ** (dof - 1)
    angle = np.interp(confidence, density.cumsum() / density.sum(), angles[1:])
    return np.sqrt(dof) * np.tan(angle)


def stl_decompose(
    y: np.ndarray, period: int, trend_span: int
) -> tuple[np.ndarray, ...]:
    """Decompose a series by robust STL with strictly periodic seasonality (Cleveland et al., 1990).

    Returns the seasonal, trend and remainder components. The initial fit uses medians, because
    with only a few cycles least squares would let one outlier bias its whole phase. The robustness
    weights are also scaled by the noise between cycles. With residuals alone, each iteration would
    further overfit a few values per phase, shrink the remainders, and make normal periods look
    anomalous.
    """
    if len(y) < 4:
        median = np.full_like(y, np.median(y))
        return np.zeros_like(y), median, y - median
    time = np.arange(len(y), dtype=float)
    cycle = period if len(y) > 2 * period else 1
    phase = np.arange(len(y)) % cycle
    noise_floor = np.ldexp(1.0, np.frexp(np.abs(y).max())[1] - SIGNIFICANT_BITS)

    diffs = y[cycle:] - y[:-cycle]
    min_cutoff = max(
        OUTLIER_SCALE * np.median(np.abs(diffs - np.median(diffs))), noise_floor
    )
    trend = time * np.median(diffs) / cycle
    season = np.array([np.median((y - trend)[i::cycle]) for i in range(cycle)])[phase]
    for _ in range(ROBUSTNESS_ITERATIONS):
        abs_residuals = np.abs(y - season - trend)
        cutoff = max(6 * np.median(abs_residuals), min_cutoff)
        weights = np.clip(1 - (abs_residuals / cutoff) ** 2, 0, None) ** 2 + EPSILON
        phase_means = np.bincount(phase, weights * (y - trend)) / np.bincount(
            phase, weights
        )
        season = (phase_means - phase_means.mean())[phase]
        trend = _fit_local_polynomials(
            time, y - season, trend_span / len(y), degree=1, weights=weights
        )[0]
    # Round to the noise floor so floating-point error cannot produce outliers in a perfect fit.
    season, trend = (
        np.rint(part / noise_floor) * noise_floor + 0.0 for part in (season, trend)
    )
    remainder = y - season - trend
    remainder[np.abs(remainder) <= noise_floor] = 0.0
    return season, y - season - remainder, remainder


def fit_least_squares(
    moments: np.ndarray, num_obs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return OLS coefficients and standard errors from [X y]'[X y]; NaN where undetermined."""
    gram = moments[:-1, :-1]
    xty = moments[:-1, -1]
    yty = moments[-1, -1]
    nans = np.full(len(gram), np.nan)
    if np.linalg.matrix_rank(gram) < len(gram):
        return nans, nans
    estimates = np.linalg.solve(gram, xty)
    rss = yty - estimates @ xty
    if num_obs <= len(gram) or rss <= EPSILON * yty:
        return estimates, nans
    residual_var = rss / (num_obs - len(gram))
    return estimates, np.sqrt(residual_var * np.linalg.inv(gram).diagonal())


def fit_logistic_regression(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum-likelihood coefficients and fitted probabilities for grouped binomial data.

    Both are NaN if there is no unique finite maximum. Under collinearity or separation, the
    information matrix becomes singular before Newton's method converges.
    """

    def log_loss(coefficients: np.ndarray) -> np.ndarray:
        """Return the negative log-probabilities of success and failure for each group."""
        return np.logaddexp(0, np.outer([-1, 1], design @ coefficients))

    outcomes = np.array([successes, trials - successes])
    estimates = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        loss = log_loss(estimates)
        p_success, p_failure = np.exp(-loss)
        information = design.T @ (design * (trials * p_success * p_failure)[:, None])
        eigenvalues = np.linalg.eigvalsh(information)
        if eigenvalues[0] <= EPSILON * max(eigenvalues[-1], 1.0):
            break
        score = design.T @ (outcomes[0] * p_failure - outcomes[1] * p_success)
        step = np.linalg.solve(information, score)
        if np.abs(step).max() < 1e-8:
            return estimates + step, np.exp(-log_loss(estimates + step)[0])
        while (outcomes * log_loss(estimates + step)).sum() > (
            outcomes * loss
        ).sum() * (1 + 1e-9):
            step /= 2
        estimates = estimates + step
    return np.full_like(estimates, np.nan), np.full(len(design), np.nan)
