"""Text corpus preprocessing for language model training.

Each module implements one operator as DataFrame functions, and ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
