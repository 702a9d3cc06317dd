"""Operators that turn a raw text corpus into training data for language models.

See README.md in this directory for details. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value: much of this package runs on Python workers that may not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
