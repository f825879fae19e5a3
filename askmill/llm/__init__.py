"""Prepare a text corpus for language-model training: filtering, deduplication, scoring, mixing and token output.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and texts are never truncated;
* empty input produces an empty result;
* other columns may have any name, and an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
