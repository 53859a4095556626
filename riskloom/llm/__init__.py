"""Prepare text corpora for language-model training: filter, deduplicate, encode, pack, shard.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. See
``corpus.Corpus`` for how they handle nulls, duplicate ids and additional columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
