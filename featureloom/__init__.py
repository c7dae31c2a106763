"""Feature engineering and model evaluation on Spark, for tables, text, images and time series."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value with the task functions that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
