"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# functions travel with their tasks, so that workers need no installed copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
