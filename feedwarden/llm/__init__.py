"""Text corpus preparation for language-model training."""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so executors do not need this package installed.
# That code must therefore not depend on any feedwarden module outside this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
