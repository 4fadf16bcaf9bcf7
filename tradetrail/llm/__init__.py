"""Text preprocessing for language-model training: filtering, deduplication, scoring and batching.

Document operators read the `doc_id` and `text` columns. Other columns may have any name and are
passed through, unless an output column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
