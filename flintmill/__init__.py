"""Flintmill: batch, graph, streaming and machine-learning jobs on PySpark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run on executors are serialized with their tasks and
# the package doesn't need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
