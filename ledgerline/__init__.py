"""ledgerline: sales, transaction, staff and data-catalog analytics on Spark.

Every operator is a plain function from DataFrames to a DataFrame, built from
``pyspark.sql.functions`` so that Catalyst plans it and whole-stage codegen runs
it.  Jobs that read the raw tables from a folder live in :mod:`ledgerline.jobs`.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python functions shipped to executors (UDFs, Arrow batch functions) are sent
# by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
