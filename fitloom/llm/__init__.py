"""Corpus preparation for language model training: filter, deduplicate, sanitise, mix, pack, shard and search.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
