"""DataFrame transformations.

A *series frame* has one row per key and date: the columns named by ``keys``, the date ``ds`` and
the value ``y``. There may be zero or more key columns, and null is a valid key value.
Series length is bounded by the number of calendar days, regardless of the number of fact rows, so a
window over one series always fits in a task. The number of series is unbounded, so joins use a
sort-merge hint where Spark would underestimate a series frame from its file size and broadcast it.
"""
