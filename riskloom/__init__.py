"""Credit-risk feature engineering, out-of-fold modelling and ensembling on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors only need PySpark, NumPy and
# PyArrow and don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
