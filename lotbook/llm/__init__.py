"""Text corpus preprocessing for language model training.

The operators take DataFrames with a ``text`` column and, where row identity matters, a numeric
``doc_id``. ``jobs`` applies each operator to the ``documents`` table in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
