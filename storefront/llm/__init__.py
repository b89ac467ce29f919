"""Operators that prepare large text and vector collections for language-model training.

Every operator is a function from DataFrames to a DataFrame; Spark partitions,
shuffles and retries the work. The functions of this package travel to the
executors by value, so a cluster needs the third-party libraries but no copy
of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
