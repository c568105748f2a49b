"""Holt-Winters exponential smoothing, vectorised over a batch of series and a parameter grid."""

from __future__ import annotations

import numpy as np

INIT_ROWS = 7


def fit_smoothing_batch(
    offsets: np.ndarray, days: np.ndarray, y: np.ndarray, param_grid: np.ndarray
) -> list[dict]:
    """Return the (alpha, beta, gamma) in ``param_grid`` with the lowest SSE, and its final state, for each series.

    The recursion is sequential in time, so the loop iterates over time steps and each step is
    vectorised across all series and parameter combinations. Weekday 0 is Monday.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    alpha, beta, gamma = param_grid.T
    weekdays = (days.astype(np.int64) + 3) % 7
    elapsed_days = np.diff(days, prepend=days[:1])
    level, trend, sse = np.zeros((3, len(starts), len(param_grid)))
    level += y[starts[:, None] + np.arange(INIT_ROWS)].mean(axis=1, keepdims=True)
    seasonal = np.zeros((len(starts), 7, len(param_grid)))

    for step in range(lengths.max(initial=0)):
        series = np.flatnonzero(lengths > step)
        rows = starts[series] + step
        # Missing days contribute no error, so the level is extrapolated along the trend across gaps.
        predicted_level = level[series] + trend[series] * elapsed_days[rows, None]
        error = y[rows, None] - predicted_level - seasonal[series, weekdays[rows]]
        level[series] = predicted_level + alpha * error
        trend[series] += beta * error
        seasonal[series, weekdays[rows]] += gamma * error
        sse[series] += error * error

    return [
        {
            "alpha": alpha[best_index],
            "beta": beta[best_index],
            "gamma": gamma[best_index],
            "sse": sse[series, best_index],
            "level": level[series, best_index],
            "slope": trend[series, best_index],
            "weekdays": seasonal[series, :, best_index].tolist(),
        }
        for series, best_index in enumerate(
            np.nan_to_num(sse, nan=np.inf).argmin(axis=1)
        )
    ]
