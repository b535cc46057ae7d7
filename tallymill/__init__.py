"""PySpark jobs and utilities for counting, aggregating, joining and partitioning shop data."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python functions that run in tasks are serialized with them,
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
