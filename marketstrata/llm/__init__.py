"""Text corpus preparation for language model training: scanning, scoring, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated
as empty. Other columns are ignored regardless of name, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
