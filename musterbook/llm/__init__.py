"""Operators that prepare a text corpus for training language models.

They filter, score, deduplicate, scan and pack documents. ``corpus`` describes their shared input,
and ``queries`` binds each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
