"""cardwatch: card-payment fraud scoring on Spark.

Batch and streaming jobs that validate and clean labelled transactions, train
and evaluate a random-forest fraud model, parse JSON transaction messages from
a broker-backed log, score them with a forest, and report on the log, the
labelled extract and earlier model runs.  Every step is a Spark DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run inside tasks (pandas UDFs,
# mapInPandas) are pickled by value, so executors run them without having
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["spec"]
