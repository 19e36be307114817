"""kilang: turn raw dealer sales, service and address data into clean views and reports on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (the accent-stripping UDF, the per-series
# forecast fit) travel with the task by value, so executors need not have kilang installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
