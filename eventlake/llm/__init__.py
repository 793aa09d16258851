"""Text preparation for language model training: extraction, filtering, deduplication and mixing.

Unless documented otherwise, each operator returns one row per input row. Operators read only the
specified columns, so other input columns can't collide with internal ones. IDs pass through
unchanged: a row with a null or duplicate ID is evaluated on its own text like any other row.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
