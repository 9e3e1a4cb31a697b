"""Preparing a text corpus for language-model training: filtering, deduplication, redaction and packing.

Operators take a DataFrame with a `text` column and, for cross-document operations, an integer `doc_id`.
Those that add columns replace any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
