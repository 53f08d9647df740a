"""Operators that prepare text and vectors for training language models.

Nothing else in the library imports this subpackage. Its task code is shipped
to the executors by value, so they need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
