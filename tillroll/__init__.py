"""Consumer-panel analytics on Spark: from receipt lines to market-research tables."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its Python helpers are serialized with each task. Executors
# need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
