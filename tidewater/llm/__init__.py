"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator on DataFrames and the job that applies it to the tables of a
folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Executors receive these functions with the task, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
