"""Operators that prepare a text corpus for training a language model.

The rest of the library doesn't depend on this package. Its executor-side helpers are pickled by
value, so executors need NumPy, pandas, PyArrow, xxhash, zstandard and sentencepiece installed, but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
