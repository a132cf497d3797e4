"""Transformations that prepare a text corpus for language model training.

Each one takes and returns DataFrames; `jobs` applies them to the tables in a source directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
