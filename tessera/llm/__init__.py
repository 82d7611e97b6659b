"""Operators for preparing text corpora: finding personal data, extracting page text,
removing duplicates and benchmark passages, scoring toxicity, packing and writing tokens.

Each module holds one operator working on DataFrames, and a report function of
``(spark, root)`` that applies it to the whole of its table below ``root``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent along with each job, so that executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
