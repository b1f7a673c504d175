"""Spark pipelines for daily marketplace price snapshots across many seller accounts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value,
# so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
