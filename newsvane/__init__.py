"""Trading signals from news headlines, daily prices and risk indicators, on Apache Spark.

Each package depends only on those listed before it: ``functions`` (column expressions), ``storage``
(tables and scratch space), ``operators`` (DataFrame transformations), ``sources`` (landed data),
``models`` (classifiers), ``maintenance`` (incremental updates), ``streaming``, and ``plans``, which
composes them into jobs that run on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with the task
# and the package does not have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
