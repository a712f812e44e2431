"""Incremental ingestion, maintenance and analysis of rain-gauge observations on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so that executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
