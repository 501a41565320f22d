"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Each preserves its input columns and adds its output columns, overwriting any
with the same name. IDs are integers, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so that it ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
