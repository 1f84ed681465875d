"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Fitted models are plain tuples of arrays,
bounded in size by their hash width or dimensions. They are shipped to executors in UDF closures.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the package installed. Code that runs in
# a task must therefore not depend on any part of the library outside this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
