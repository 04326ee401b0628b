"""Text corpus preparation for language models: extraction, filtering, deduplication, search and token output.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text`` and handle edge
cases consistently. Every row is a separate document, even if its id is null or duplicated. Null text is treated as
empty. Texts are never truncated. Other columns may have any name, and empty input produces empty output.

Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
