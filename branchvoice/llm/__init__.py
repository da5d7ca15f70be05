"""Text corpus preparation for language-model training: filtering, deduplication, sanitising, mixing and packing.

Nothing else in the library imports this package. Its Python helpers are pickled by value and shipped with each job, so
executors need NumPy, PyArrow and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
