"""Preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and,
beside it, the job that applies the operator to the corpus tables
(``documents``, ``pages``, ``benchmark``) of a data folder.  Nothing else in
the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
