"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Null text is treated as
empty, texts are never truncated, and empty input produces empty output. Operators that return input rows preserve
all their columns, regardless of name, except that an added column replaces an existing one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
