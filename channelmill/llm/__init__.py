"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Every operator takes a DataFrame of documents with at least ``doc_id`` and ``text``. Additional columns
may have any name. Words, shingles and texts are identified by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
