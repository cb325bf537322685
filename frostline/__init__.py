"""frostline: cold-chain logistics analytics on Spark.

The library turns the landed message feeds of a vaccine cold chain (vehicle
sensor readings, hospital orders and factory shipments) into decoded tables,
cold-chain violation flags, delivery estimates, a per-warehouse stock ledger,
anomaly scores, demand forecasts and the metrics a dashboard shows.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so batch tables and Structured Streaming sources share one code
path wherever Spark allows it.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside tasks (pandas UDFs, stateful stream steps)
# are shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
