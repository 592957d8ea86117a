"""tabscore: prepare tabular features and score them in batch or as files land, on Spark.

The package is organised by what a job needs:

* ``functions``  column expressions (number parsing, flag encoding, UTC calendar maths)
* ``operators``  DataFrame -> DataFrame building blocks (deduplicate, clean, encode,
  scale, fit, score, evaluate, keep histories)
* ``sources``    readers for raw extracts and stored stage tables
* ``sinks``      CSV exports, never-overwritten archives, SQL table appends
* ``plans``      the churn-scoring jobs and reports built from the operators
* ``streaming``  the same jobs driven by Structured Streaming as files land
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in executors travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
