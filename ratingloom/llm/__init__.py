"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
