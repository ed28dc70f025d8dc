"""Operators that prepare text for language-model training: filters, deduplication, formatting and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
