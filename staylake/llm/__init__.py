"""Prepare a text corpus for training language models: filter, deduplicate, mix and shard it.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Both are nullable, duplicate
ids and rows are allowed, and extra columns may have any name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
