"""Preparing text corpora for training language models: scoring, deduplicating, mixing, packing and searching.

The operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Both may contain
duplicates or nulls. Other columns pass through, unless an operator returns a column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
