"""Operators that turn a raw text corpus into training data.

Their Python functions travel to the executors with each job, so a cluster
needs the libraries they use but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
