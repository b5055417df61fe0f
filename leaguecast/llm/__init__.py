"""Preparing text for language-model training: cleaning, de-duplication, scoring and mixing.

Each module holds one operation on DataFrames; ``jobs`` applies them to whole
tables. Functions that run inside tasks are sent to the executors by value, so
executors need numpy, pyarrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
