"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and one
function of (spark, data_dir) that applies it to a whole table.  Nothing else
in barworks imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the tasks with each job, so the executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
