"""Operators that prepare text for training language models.

Documents are tables with an integer ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
