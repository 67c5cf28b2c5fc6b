"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``souq.llm.jobs`` applies them to a folder of tables.  Functions that run in
Python workers are pickled by value, so executors need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
