"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, an operator returns every input row, including duplicates and rows
without an id, and adds its results as new columns. A result column overwrites an input column of
the same name; all other columns pass through, regardless of name. Null text is treated as an empty
string, and empty input produces empty output.

Task code is pickled by value, so executors need NumPy, PyArrow, regex, tokenizers, xxhash and
zstandard, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
