"""Select whole documents, in seeded random order, to match a word budget as closely as possible."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The subset-sum search covers this many documents on each side of the point where the budget is exceeded.
MAX_SUBSET_CANDIDATES = 32


def _nearest_set_bit(bits: int, target: int) -> int:
    """Return the position of the set bit nearest to ``target``, preferring the lower on a tie. Bit 0 must be set."""
    below = (bits & (2 << target) - 1).bit_length() - 1
    high_bits = bits >> target
    above = target + (high_bits & -high_bits).bit_length() - 1
    return above if high_bits and above - target < target - below else below


def fill_word_budget(bucket: pa.Table) -> pa.Table:
    """Fill the word budget ``room`` from one bucket of documents whose total word count exceeds it.

    All documents with a sampling key (``draw``) below ``cut`` are selected. ``extra`` lists the keys of
    the subset of the next candidates that best matches the remaining budget, preferring lower keys.
    """
    bucket = bucket.sort_by("draw")
    sizes = bucket["size"].to_numpy()
    budget = bucket["room"][0].as_py()
    num_preselected = max(
        int(np.searchsorted(np.cumsum(sizes), budget, side="right"))
        - MAX_SUBSET_CANDIDATES,
        0,
    )
    candidates = bucket.slice(num_preselected, 2 * MAX_SUBSET_CANDIDATES).to_pylist()
    # Bit n of subset_sums[i] is set if a subset of the last i candidates totals n words.
    subset_sums = [1]
    for candidate in reversed(candidates):
        subset_sums.append(subset_sums[-1] | subset_sums[-1] << candidate["size"])
    remaining = _nearest_set_bit(
        subset_sums.pop(), budget - int(sizes[:num_preselected].sum())
    )
    extra_keys = []
    for candidate, reachable_sums in zip(candidates, reversed(subset_sums)):
        if (
            candidate["size"] <= remaining
            and reachable_sums >> (remaining - candidate["size"]) & 1
        ):
            extra_keys.append(candidate["draw"])
            remaining -= candidate["size"]
    selection = {
        "cut": [candidates[0]["draw"]],
        "extra": pa.array([extra_keys], pa.list_(pa.int64())),
    }
    return pa.table({"pattern": bucket["pattern"][:1], **selection})
