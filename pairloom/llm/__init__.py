"""Prepare text corpora for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Multi-pass operators run eagerly, store their intermediate tables under ``spark.checkpoint.dir``,
and read their input more than once, so the input must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
