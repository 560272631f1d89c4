"""NumPy kernels for operations with no efficient Spark SQL equivalent. Each processes one bounded-size block."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
