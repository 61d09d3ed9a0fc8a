"""Layered client exposure tables on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
