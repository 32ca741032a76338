"""Card-fraud cleaning, features, training, scoring and monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
