"""Training-data operators: scoring, de-duplication, mixing, filtering, tokenising and search.

Functions that run on executors are shipped by value, so the executors need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
