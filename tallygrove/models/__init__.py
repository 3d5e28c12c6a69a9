"""Classification: keyword and sparse features, Gini trees, random forests, naive Bayes and cross-validation."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
