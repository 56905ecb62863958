"""Array kernels that run on executors, one bounded group or batch of rows at a time.

These modules import nothing from the rest of the package and are pickled by value, so executors
need NumPy and PyArrow but do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
