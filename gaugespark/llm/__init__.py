"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenisation.

Most operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
