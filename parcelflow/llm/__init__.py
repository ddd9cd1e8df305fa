"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; :mod:`.queries` applies them to whole
tables.  Nothing else in the library imports this subpackage.  Functions that run in Python
workers are pickled by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
