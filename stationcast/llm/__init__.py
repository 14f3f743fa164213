"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Every operator takes DataFrames, reads only the columns listed in its docstring, and produces one result per input
row, including duplicates. When an operator passes input columns through, any column with the same name as an output
column is overwritten; no other name collisions can occur.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
