"""Prepare a text corpus for language model training: extraction, filtering, deduplication and tokenization.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text`. Operators that report on documents
return `doc_id` plus their own output columns, and ignore any others. Operators that filter or rewrite documents
preserve the input columns. Input columns therefore never collide with output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
