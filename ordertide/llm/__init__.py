"""Prepare a text corpus for language-model training: filtering, deduplication, mixing and packing.

Every operator takes a DataFrame of documents with `doc_id` and `text` columns. See `corpus` for shared conventions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
