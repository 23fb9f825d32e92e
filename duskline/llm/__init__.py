"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring and tokenization.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""

from pyspark import cloudpickle

import duskline

# Pickle the library's code by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(duskline)
