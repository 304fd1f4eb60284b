"""Prepare text for training language models: filter, deduplicate, de-identify, mix and pack it.

Throughout this package, words are delimited by ASCII whitespace, and null text has no words.
Operators read only the columns they specify, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
