"""Operators that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
