"""Operators that prepare a text corpus for language model training. See this package's README.

The package is pickled by value and shipped with tasks, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
