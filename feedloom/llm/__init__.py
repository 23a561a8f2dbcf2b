"""Operators that turn a raw corpus into training data: filtering, deduplication, tokenization, search and manifests.

Most take a DataFrame of documents with an integer `doc_id` column and a `text` column. Other columns are never read,
so their names can't collide with output columns. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the small amount of task code ships with each task, and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
