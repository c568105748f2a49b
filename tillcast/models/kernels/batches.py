"""Convert an Arrow batch of packed series to NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_series(packed: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the series offsets and flattened columns, with ``ds`` converted to days since the Unix epoch."""
    rows = packed.flatten()
    columns = {
        field.name: rows.field(field.name).to_numpy(zero_copy_only=False)
        for field in rows.type
    }
    columns["ds"] = (columns["ds"] - np.datetime64("1970-01-01")) / np.timedelta64(
        1, "D"
    )
    offsets = packed.offsets.to_numpy()
    return offsets - offsets[0], columns


def iter_series(packed: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """Yield each series as a dict of column arrays."""
    offsets, columns = flatten_series(packed)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield {name: values[start:end] for name, values in columns.items()}
