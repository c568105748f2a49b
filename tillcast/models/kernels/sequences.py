"""Convert windows of daily values into normalised input sequences for the LSTM."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each time step is one week: seven values and seven missing-value indicators.
NUM_INPUT_FEATURES = 14


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length lists as matrix rows, converting nulls to NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def build_network_input(
    context: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the input sequences, scales and scaled baseline forecasts for context windows of whole weeks.

    The baseline is each weekday's mean over the context; the network learns the residual.
    """
    scale = np.nanmean(np.abs(context), axis=1, keepdims=True)
    scale[scale == 0] = 1.0
    weeks = (context / scale).reshape(len(context), -1, 7)
    is_observed = ~np.isnan(weeks)
    counts = is_observed.sum(axis=1)
    weekday_means = np.where(
        counts > 0, np.nansum(weeks, axis=1) / np.maximum(counts, 1), 1.0
    )
    sequences = np.concatenate(
        [np.nan_to_num(weeks - weekday_means[:, None]), is_observed - 1.0], axis=2
    )
    return sequences, scale, np.tile(weekday_means, horizon // 7)


def build_training_rows(context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Build one row per example: the normalised context followed by the residual targets, with NaN if missing."""
    x, scale, baseline = build_network_input(context, target.shape[1])
    values = np.where(x[:, :, 7:] == 0, x[:, :, :7], np.nan)
    return np.hstack([values.reshape(context.shape), target / scale - baseline])


def split_input_and_target(
    rows: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split rows from :func:`build_training_rows` into input sequences and targets."""
    weeks = rows[:, :-horizon].T.copy().reshape(-1, 7, len(rows))
    is_missing = np.isnan(weeks)
    weeks[is_missing] = 0.0
    return (
        np.concatenate([weeks, 0.0 - is_missing], axis=1).transpose(2, 0, 1),
        rows[:, -horizon:],
    )


def forecast_recursively(
    context: np.ndarray,
    lead_days: pa.ListArray,
    block_days: int,
    network: Callable[[np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Forecast each context at its 1-based ``lead_days``, feeding each predicted block back in as context."""
    rows = pc.list_parent_indices(lead_days).to_numpy()
    day_offsets = lead_days.flatten().to_numpy() - 1
    context = context.copy()
    predictions = np.zeros(len(day_offsets))
    for block in range(day_offsets.max(initial=-1) // block_days + 1):
        active_rows = np.unique(rows[day_offsets >= block * block_days])
        x, scale, baseline = build_network_input(context[active_rows], block_days)
        context[active_rows] = np.hstack(
            [context[active_rows, block_days:], scale * (baseline + network(x))]
        )
        in_block = day_offsets // block_days == block
        predictions[in_block] = context[
            rows[in_block], day_offsets[in_block] % block_days - block_days
        ]
    return np.split(predictions, np.searchsorted(rows, np.arange(1, len(context))))
