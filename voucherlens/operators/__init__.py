"""Operators on assignments, requests and winners; each takes and returns DataFrames."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# The few Python functions here travel to the executors with the job, so the package
# need not be installed there.
register_pickle_by_value(sys.modules[__name__])
