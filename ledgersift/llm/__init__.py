"""Score, filter, deduplicate and pack a text corpus for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, processes texts
in full, and ignores any column it does not explicitly reference, regardless of its name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
