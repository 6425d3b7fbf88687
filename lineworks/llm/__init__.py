"""Operators that turn a document corpus into training data for language models.

The package's functions travel to the executors by value, so executors need
NumPy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
