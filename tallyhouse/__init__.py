"""Tallyhouse: sales XML feeds to normalized tables, fact tables and reports, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
