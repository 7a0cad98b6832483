"""Prepare a text corpus for training language models: filter, deduplicate, mix, shard and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; mixing
and sharding also read a ``source`` column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
