"""Text corpus preprocessing for LLM training. The rest of the library does not import this package.

Operators that add columns overwrite input columns of the same name and pass all others through.
Operators that return a new table read only their documented input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
