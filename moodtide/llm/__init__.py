"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Documents have ``doc_id`` and ``text`` columns; ``queries`` binds each
operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so that only the driver needs this package installed. That code must not
# reference the rest of the library, which is not shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
