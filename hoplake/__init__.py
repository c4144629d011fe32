"""A bronze, silver and gold data lake for a brewery directory, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need hoplake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
