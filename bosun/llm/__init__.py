"""Operators that prepare text corpora for training language models.

Each module is one operator with a general interface plus a job of
``(spark, tables_dir)`` that applies it to a whole table and returns a
compact result.  Nothing outside this package imports it.

Functions of this package travel to the executors by value, so a cluster
needs only PySpark, PyArrow and NumPy installed, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
