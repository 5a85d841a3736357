"""Spark jobs that validate, pseudonymise, transfer and warehouse mutation files and clinical data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialised with their task and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
