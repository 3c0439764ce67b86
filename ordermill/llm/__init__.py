"""Operators that turn a raw corpus into training data for language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

from ordermill import errors

# Pickle by value to ship the array code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
