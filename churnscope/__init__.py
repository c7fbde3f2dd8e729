"""churnscope: customer-health and retention analytics on Apache Spark.

The library scores each subscription account's frustration and churn risk,
validates and refreshes the account snapshot, summarises health by segment,
tenure and month, ranks intervention candidates, and trains the anomaly and
risk models, all as DataFrame plans that Catalyst optimises and that scale
out with the cluster.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Spark's Python workers by value, so jobs
# run from any folder and on clusters where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
