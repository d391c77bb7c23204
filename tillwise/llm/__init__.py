"""Corpus preparation for language-model training: scanning, filtering, deduplication, mixing and web archives.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import tillwise

# Pickle functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(tillwise)
