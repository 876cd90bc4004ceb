"""Market-data jobs for Apache Spark: price bars, indicators, retrieval and close-price models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
