"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and search.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Those that add columns preserve
the existing ones, overwriting any with the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
