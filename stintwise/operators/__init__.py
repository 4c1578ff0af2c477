"""Domain-agnostic DataFrame operators that keep tasks balanced under heavy key skew."""

import sys

from pyspark import cloudpickle

# A few operators run NumPy helpers inside tasks. Pickle these by value, so the package needn't be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
