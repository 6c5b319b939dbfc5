"""Operators that turn a raw corpus into training data for language models.

Input DataFrames have the columns ``doc_id`` (an integer) and ``text``. Words are split on ASCII
whitespace and are not normalized. Texts are never truncated, and every operator returns an empty
result for empty input. Nothing else in termloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
