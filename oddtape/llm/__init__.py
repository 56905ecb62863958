"""Operators that prepare a text corpus for language model training; see this package's README.md.

Nothing else in the library imports this package. Its task functions are pickled by value, so
executors need the third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
