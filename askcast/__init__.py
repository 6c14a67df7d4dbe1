"""Predict whether a programming question will be answered from its text, using Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors need only NumPy and PyArrow, not an
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
