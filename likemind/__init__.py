"""Recommendation, classification and model evaluation as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and PyArrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
