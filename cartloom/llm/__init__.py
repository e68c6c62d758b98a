"""Operators that prepare text corpora for training language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Python code that runs in tasks
is pickled by value, so executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
