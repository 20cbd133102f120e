"""Event-time analytics for batch and streaming data on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``streaming`` support for running operators across micro-batches, and ``plans`` the jobs built from all of these.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
