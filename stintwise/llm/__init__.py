"""Operators that prepare text corpora and their embeddings for training language models.

Nothing else in the library imports this package. Its README lists the operators and how they scale.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
