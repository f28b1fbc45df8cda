"""Text corpus preparation for language model training: archives, filtering, deduplication, tokenization and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read only
their documented columns, so extra columns may have any name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
