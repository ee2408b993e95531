"""Preparation of text corpora for language-model training: filters, deduplication, mixing, search and archives.

Each module holds one operator as a plain function on DataFrames; ``jobs`` applies them to a folder
of stored tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
