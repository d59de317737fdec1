"""Operators that turn a raw text corpus into training data for language models.

Each module has one operator, which takes and returns DataFrames, and a job that applies it to a
folder of tables. An operator reads only its documented columns and ignores all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
