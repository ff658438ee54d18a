"""ledgerlake: Spark jobs for bank-statement transactions.

Statement CSV files are published as JSON messages on a topic, landed in a
partitioned JSON lake, and analysed as a typed transaction table.  Every job
here is a DataFrame -> DataFrame function that runs on the caller's
SparkSession; jobs never stop the session and work with ANSI mode on.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions from this package that run in Python workers (pandas UDFs and
# mapInPandas steps) are shipped by value, so executors need not have the
# package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
