"""Operators that prepare text corpora for language-model training: secret scans, exact and
near deduplication, source mixing, license scans, repeated-passage removal, tokenization,
language and toxicity scores, and near-duplicate vectors.

Functions of this package travel to Spark's Python workers by value, so executors need no
installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
