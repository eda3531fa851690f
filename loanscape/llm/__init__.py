"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its task functions are pickled by value, so
executors need only the third-party dependencies installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
