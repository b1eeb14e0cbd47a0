"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so that the package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
