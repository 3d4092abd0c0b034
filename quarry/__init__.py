"""quarry: table analytics and machine learning on Spark DataFrames.

Relational operators are functions from DataFrame to DataFrame, scalar helpers
return Columns, and anything that learns is a ``pyspark.ml`` estimator or a
training loop that sums its statistics on executors.  The ``plans`` package
binds those operators to named jobs over a folder of Parquet tables.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run in executors (pandas stages) are shipped by value,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
