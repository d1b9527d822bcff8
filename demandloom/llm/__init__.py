"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. Its ``README.md`` describes each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
