"""Preparing text corpora for language-model training.

Every operator takes a DataFrame and column names and returns a DataFrame; Spark partitions
and shuffles the work, and Python inside the tasks sees one Arrow batch at a time. In the
``documents`` tables they are made for, ``doc_id`` is the key: filled and unique. A null key is
still processed like any other value, and rows that repeat a key share its decisions.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so executors need no installed copy of this package; only
# ``bpe``, whose tasks share a codec kept in its module, must be importable there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
