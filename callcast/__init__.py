"""Emergency call analytics on Apache Spark: from a paginated feed to hourly forecasts and dashboard metrics."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
