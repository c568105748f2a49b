"""Executor-side numerical kernels for steps that built-in Spark functions cannot express.

These modules depend only on NumPy and Arrow and are pickled by value, so the package does not
need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
