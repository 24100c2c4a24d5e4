"""Operators that prepare text corpora for training language models.

Each module holds one operator with its query over a folder of Parquet tables;
``tasks``, ``bytetext`` and ``components`` hold what they share. The package is
self-contained: nothing else in tickwarden imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
