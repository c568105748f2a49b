"""Maximum a posteriori (MAP) estimation of the additive model for a single series.

With y scaled to at most 1 and time normalised to [0, 1], the fit minimises

    n log(sigma) + RSS / (2 sigma^2) + 2 sigma^2 + sum((weight / scale)^2) / 2 + sum(|delta|) / changepoint_scale

which puts normal priors on the linear trend and seasonal weights, a Laplace prior on the slope changes
and a half-normal prior on the noise (Taylor and Letham, "Forecasting at Scale", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np

# Lower bound on sigma; a noiseless series would otherwise drive it to 0.
MIN_SIGMA = 1e-4
MAX_STEPS = 500
TOLERANCE = 1e-7

# Minimum number of observations needed to distinguish a trend from noise.
MIN_TREND_ROWS = 7

# Maximum number of grid points held in memory at once.
BLOCK_ROWS = 8192


def place_changepoints(t: Sequence[float], count: int, fraction: float) -> np.ndarray:
    """Return up to ``count`` changepoint times, evenly spaced by row over the first ``fraction`` of the history."""
    last_row = max(int(len(t) * fraction) - 1, 0)
    return np.array(
        [
            t[row]
            for row in np.rint(
                np.linspace(0, last_row, min(count, last_row) + 1)
            ).astype(int)[1:]
        ]
    )


def iter_grid_blocks(
    days: np.ndarray, y: np.ndarray, per_day: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (days, values) blocks of a regular grid spanning ``days``, filling missing values with 0."""
    grid_indices = np.rint((days - days[0]) * per_day).astype(np.int64)
    for start in range(0, grid_indices[-1] + 1, BLOCK_ROWS):
        rows = np.arange(start, min(start + BLOCK_ROWS, grid_indices[-1] + 1))
        observed = slice(*grid_indices.searchsorted([start, start + BLOCK_ROWS]))
        yield days[0] + rows / per_day, np.bincount(
            grid_indices[observed] - start, y[observed], len(rows)
        )


def fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Return the Fourier features of one seasonality, with columns ordered sin 1, cos 1, sin 2, ..."""
    fundamental = np.exp(2j * np.pi * (days % period) / period)
    terms = np.empty((2 * order, len(days)))
    harmonic = fundamental
    for i in range(order):
        terms[2 * i], terms[2 * i + 1] = harmonic.imag, harmonic.real
        harmonic = harmonic * fundamental
    return terms.T


def can_fit_seasonality(span: float, n: int, period: float, order: int) -> bool:
    """Return whether the history covers about one period or more, with at least two observations per weight."""
    return span >= 0.99 * period and n >= 2 * (2 * order + 1)


def encode_regressors(regressors: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One-hot encode string regressors as ``name=value`` columns and pass numeric ones through."""
    columns = {}
    for name, values in regressors.items():
        if values.dtype == object:
            columns.update(
                {
                    f"{name}={value}": values == value
                    for value in sorted(set(values) - {None})
                }
            )
        else:
            columns[name] = values
    return columns


def solve_lasso(
    gram: np.ndarray, xty: np.ndarray, penalty: float, start: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise ``x'gram x / 2 - xty'x + penalty |x|`` with an active-set method. Return (solution, converged)."""
    x, signs = start.copy(), np.sign(start)
    for _ in range(MAX_STEPS):
        active = np.flatnonzero(signs)
        candidate = np.linalg.solve(
            gram[active[:, None], active], xty[active] - penalty * signs[active]
        )
        flipped = np.flatnonzero(candidate * signs[active] < 0)
        if flipped.size:
            # Step towards the candidate until a coefficient reaches zero, then drop it from the active set.
            step_sizes = x[active[flipped]] / (x[active[flipped]] - candidate[flipped])
            x[active] += step_sizes.min() * (candidate - x[active])
            leaving_index = active[flipped[step_sizes.argmin()]]
            x[leaving_index] = signs[leaving_index] = 0
            continue
        x[active] = candidate
        neg_gradient = xty - gram @ x
        neg_gradient[active] = 0
        if np.abs(neg_gradient).max(initial=0) <= penalty * (1 + TOLERANCE):
            return x, True
        entering_index = np.abs(neg_gradient).argmax()
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return x, False


def posterior_mode(
    ridge_features: np.ndarray,
    hinge_features: np.ndarray,
    y: np.ndarray,
    changepoint_scale: float,
    n: int | None = None,
) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """Return the MAP ridge weights (standard normal prior), hinge weights, sigma and a convergence flag.

    A QR decomposition reduces the observations to one row per column. The ridge features may be
    collinear; an SVD eliminates them for any sigma, leaving a small lasso problem. The solver
    alternates between the lasso and a closed-form sigma update. Pass the original observation
    count as ``n`` if the rows are already QR-reduced.
    """
    n, n_ridge = n or len(y), ridge_features.shape[1]
    r_factor = np.linalg.qr(
        np.vstack([ridge_features.T, hinge_features.T, y]).T, mode="r"
    )
    u, singular_values, vt = np.linalg.svd(r_factor[:, :n_ridge], full_matrices=False)
    hinges_and_target = r_factor[:, n_ridge:]
    projected = u.T @ hinges_and_target
    orthogonal = hinges_and_target - u @ projected
    orthogonal_gram = orthogonal.T @ orthogonal

    deltas = np.zeros(hinge_features.shape[1])
    variance = max(y @ y / n, MIN_SIGMA**2)
    for _ in range(MAX_STEPS):
        residual_factors = variance / (singular_values**2 + variance)
        gram = orthogonal_gram + (projected.T * residual_factors) @ projected
        deltas, lasso_converged = solve_lasso(
            gram[:-1, :-1], gram[:-1, -1], variance / changepoint_scale, deltas
        )
        residual_coefs = np.append(-deltas, 1.0)
        residual = np.concatenate(
            [
                orthogonal @ residual_coefs,
                residual_factors * (projected @ residual_coefs),
            ]
        )
        rss = residual @ residual
        prev_variance = variance
        variance = max(2 * rss / (n + np.sqrt(n * n + 16 * rss)), MIN_SIGMA**2)
        variance_converged = abs(variance - prev_variance) <= TOLERANCE * variance
        if variance_converged or not lasso_converged:
            break
    weights = vt.T @ (
        singular_values
        / (singular_values**2 + prev_variance)
        * (projected @ residual_coefs)
    )
    return (
        weights,
        deltas,
        float(np.sqrt(variance)),
        bool(lasso_converged and variance_converged),
    )


def fit_series(
    days: np.ndarray,
    y: np.ndarray,
    regressors: Mapping[str, np.ndarray],
    *,
    seasons: Sequence[tuple[str, float, int]],
    changepoints: int,
    changepoint_range: float,
    trend_scale: float,
    changepoint_scale: float,
    seasonality_scale: float,
    per_day: int = 0,
) -> dict:
    """Fit a series of at least two observations in chronological order and return its model row.

    A seasonality or trend with insufficient history would overfit and extrapolate poorly, so its
    weights stay 0 and it is listed in ``left_out``. If ``per_day`` is set, the history comes from
    :func:`iter_grid_blocks` and is QR-reduced block by block; regressors are not supported in that mode.
    """
    span = days[-1] - days[0]
    y_scale = np.abs(y).max() or 1.0
    if per_day:
        n, blocks = round(span * per_day) + 1, iter_grid_blocks(days, y, per_day)
        changepoint_times = place_changepoints(
            range(n), changepoints, changepoint_range
        ) / (n - 1)
    else:
        n, blocks = len(y), [(days, y)]
        changepoint_times = place_changepoints(
            (days - days[0]) / span, changepoints, changepoint_range
        )
    encoded_regressors = encode_regressors(regressors)

    def build_design_matrix(block_days: np.ndarray, values: np.ndarray) -> np.ndarray:
        t = (block_days - days[0]) / span
        terms = [
            *(
                fourier_features(block_days, period, order).T
                for _, period, order in seasons
            ),
            *encoded_regressors.values(),
        ]
        return np.vstack(
            [
                np.ones_like(t),
                t,
                values / y_scale,
                np.maximum(t - changepoint_times[:, None], 0),
                *terms,
            ]
        )

    design_blocks = (build_design_matrix(*block) for block in blocks)
    columns = reduce(
        lambda acc, block: np.linalg.qr(np.hstack([acc, block]).T, mode="r").T,
        design_blocks,
    )
    (ones, t, target), hinge_features, terms = np.split(
        columns, [3, 3 + len(changepoint_times)]
    )

    # Centre the terms so they cannot absorb the intercept; an unobserved weekday then gets the average level.
    means = terms @ ones / n
    centred = terms - np.outer(means, ones)
    # Constant terms, such as daily seasonality on date-only data, keep a weight of 0.
    term_mask = np.einsum("ij,ij->i", centred, centred) > 1e-18 * n
    included = {
        name: can_fit_seasonality(span, n, period, order) or not order
        for name, period, order in seasons
    }
    term_mask &= np.repeat(
        [*included.values(), True],
        [*(2 * order for _, _, order in seasons), len(encoded_regressors)],
    )
    included["trend"] = n >= MIN_TREND_ROWS
    ridge_features = np.vstack(
        [
            trend_scale * t * included["trend"],
            trend_scale * ones,
            seasonality_scale * centred[term_mask],
        ]
    )
    hinge_features = hinge_features * included["trend"]
    solution, deltas, sigma, converged = posterior_mode(
        ridge_features.T, hinge_features.T, target, changepoint_scale, n
    )
    # Each fitted coefficient uses about one degree of freedom, which matters for short histories.
    n_fitted = 1 + included["trend"] + term_mask.sum() + np.count_nonzero(deltas)
    # Skip the correction for exact fits: callers detect them by sigma being at its lower bound.
    if sigma > MIN_SIGMA * (1 + TOLERANCE):
        sigma *= np.sqrt(n / max(n - n_fitted, 1))

    weights = np.zeros(len(terms))
    weights[term_mask] = seasonality_scale * solution[2:]
    *seasonal_weights, effects = np.split(
        weights, np.cumsum([2 * order for _, _, order in seasons])
    )
    return {
        "y_scale": y_scale,
        "k": trend_scale * solution[0],
        "m": trend_scale * solution[1] - weights @ means,
        "sigma": sigma,
        "changepoints": changepoint_times,
        "deltas": deltas,
        **{name: coefs for (name, _, _), coefs in zip(seasons, seasonal_weights)},
        "effects": list(zip(encoded_regressors, effects)),
        "converged": converged,
        "left_out": [name for name, is_included in included.items() if not is_included],
    }
