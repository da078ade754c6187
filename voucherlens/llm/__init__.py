"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents or conversations;
:mod:`voucherlens.llm.jobs` applies them to a folder of tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors with the job, so the package
# need not be installed there.
register_pickle_by_value(sys.modules[__name__])
