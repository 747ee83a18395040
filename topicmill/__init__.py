"""Curate, tokenize, train on, score and evaluate topic-labelled text with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so they are serialized with each task. Executors
# need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
