"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Each operator reads only the columns it references
explicitly, so other input columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
