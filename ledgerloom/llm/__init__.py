"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Annotation operators add one struct column,
named by their ``output`` argument. An existing column with that name is replaced; all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and Arrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
