"""Supervised and unsupervised models, and model selection."""

from pyspark import cloudpickle

import wardcast

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(wardcast)
