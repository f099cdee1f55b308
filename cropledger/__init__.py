"""Spark jobs that turn monthly crop supply-and-demand bulletins into validated panels and annual figures."""

import sys

from pyspark import cloudpickle

# Pickle the few task-side Python helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
