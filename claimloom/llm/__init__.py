"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its task code is pickled by value, so
executors need NumPy, PyArrow, SentencePiece and Zstandard installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
