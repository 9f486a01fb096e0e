"""Text corpus preparation for model training: extraction, filtering, mixing and packing.

Nothing else in the library depends on this subpackage. Its task code is pickled by value with each
job, so executors need the third-party packages but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
