"""Training-data preparation: filtering, de-duplication, tokenising and scoring of text documents.

Every operator takes and returns DataFrames. Nothing else in the package
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Executors need no copy of this package: its functions travel with each job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
