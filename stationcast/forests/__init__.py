"""Per-station random forests, trained, scored and evaluated for all stations in a single Spark plan.

MLlib fits one model per call, which does not scale to thousands of small models. Instead, Spark prepares, groups
and distributes the data, and each task fits or scores a block of one station's trees with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
