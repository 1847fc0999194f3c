"""Customer analytics for retail invoice lines on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators``
transforms DataFrames and trains models, ``streaming`` updates tables from streaming input, and
``plans`` composes them into schedulable jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
