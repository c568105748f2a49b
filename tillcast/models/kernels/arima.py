"""ARIMA for a single evenly spaced series, estimated by Hannan-Rissanen (1982) two-stage regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LONG_AR_ORDER = 35
MAX_ROOT = 0.99


def _lag_columns(
    values: np.ndarray, lags: Sequence[int], start: int
) -> list[np.ndarray]:
    return [values[start - lag : len(values) - lag] for lag in lags]


def _fit_least_squares(
    target: np.ndarray, columns: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    design = np.column_stack(columns)
    gram = design.T @ design
    # A small ridge penalty avoids a singular matrix for constant or exactly periodic series.
    weights = np.linalg.solve(
        gram + np.eye(len(gram)) * (1e-9 * gram.trace() + 1e-12), design.T @ target
    )
    return weights, target - design @ weights


def _stabilise_coefficients(lags: Sequence[int], weights: np.ndarray) -> np.ndarray:
    """Expand the weights to a dense lag vector, damping them if needed to keep the recursion stable."""
    dense_weights = np.zeros(max(lags, default=0))
    dense_weights[np.array(lags, dtype=int) - 1] = weights
    spectral_radius = np.abs(np.roots(np.append(1.0, -dense_weights))).max(initial=0)
    return dense_weights * (MAX_ROOT / max(spectral_radius, MAX_ROOT)) ** np.arange(
        1, len(dense_weights) + 1
    )


def _one_step_residuals(z: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Return the one-step-ahead residuals of a centred series, using 0 until all AR lags are available."""
    ma_terms = [(lag, weight) for lag, weight in enumerate(ma.tolist(), 1) if weight]
    residuals = [0.0] * (len(ma) + len(ar))
    for value in np.convolve(z, np.append(1.0, -ar), "valid").tolist():
        for lag, weight in ma_terms:
            value -= weight * residuals[-lag]
        residuals.append(value)
    return np.array(residuals[len(ma) :])


def fit_series(
    y: np.ndarray,
    horizon: int,
    orders: Sequence[tuple[int, Sequence[int], Sequence[int]]],
) -> dict:
    """Fit each order (d, AR lags, MA lags), select the best by AIC and forecast ``horizon`` steps ahead."""
    scale = np.abs(y).max() or 1.0
    n_scored = len(y) - 1 - max(max(ar_lags) for _, ar_lags, _ in orders)
    candidates = []
    for d in sorted({d for d, _, _ in orders}):
        mean = np.diff(y, d).mean()
        z = (np.diff(y, d) - mean) / scale
        # Estimate the innovations for the MA terms from the residuals of a long autoregression.
        long_order = min(LONG_AR_ORDER, len(z) // 4)
        innovations = np.append(
            np.zeros(long_order),
            _fit_least_squares(
                z[long_order:], _lag_columns(z, range(1, long_order + 1), long_order)
            )[1],
        )
        for _, ar_lags, ma_lags in (order for order in orders if order[0] == d):
            start = max(long_order, *ar_lags, *ma_lags)
            weights, _ = _fit_least_squares(
                z[start:],
                _lag_columns(z, ar_lags, start)
                + _lag_columns(innovations, ma_lags, start),
            )
            ar = _stabilise_coefficients(ar_lags, weights[: len(ar_lags)])
            ma = 0.0 - _stabilise_coefficients(ma_lags, -weights[len(ar_lags) :])
            residuals = _one_step_residuals(z, ar, ma)
            aic = n_scored * np.log(
                np.mean(residuals[-n_scored:] ** 2) + 1e-18
            ) + 2 * len(weights)
            candidates.append((aic, d, mean, ar, ma, z, residuals))
    _, d, mean, ar, ma, z, residuals = min(
        candidates, key=lambda candidate: candidate[0]
    )

    n_observed = len(z)
    z = np.append(z, np.zeros(horizon))
    residuals = np.append(residuals, np.zeros(horizon))
    for t in range(n_observed, n_observed + horizon):
        z[t] = ar[::-1] @ z[t - len(ar) : t] + ma[::-1] @ residuals[t - len(ma) : t]
    forecast = mean + scale * z[n_observed:]
    return {
        "d": d,
        "c": mean * (1 - ar.sum()),
        "ar": ar,
        "ma": ma,
        "path": y[-1] + forecast.cumsum() if d else forecast,
    }
