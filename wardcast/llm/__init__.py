"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import wardcast

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(wardcast)
