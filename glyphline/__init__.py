"""Prepare, train, promote and serve linear image classifiers on Spark tables and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and PyArrow but do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
