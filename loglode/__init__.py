"""Log mining and density clustering as PySpark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value with the tasks that call them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
