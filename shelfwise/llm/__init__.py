"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Functions and models of this package travel with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
