"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
the tasks that use it, so executors need the third-party libraries installed but not ``tidemark``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
