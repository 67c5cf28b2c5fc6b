"""The shop's operators.

Functions of this package that run in Spark's Python workers are sent to them
by value, so the cluster's machines need no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
