"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

The operators read ``doc_id`` (bigint) and ``text`` (string). Those that return their input rows pass all
other columns through; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
