"""lakegrid: Spark jobs for a geospatial and climate data lake.

Raster tiles, vector features, file and object listings, access policies,
upload logs, admin boundaries and climate or vegetation series are all
DataFrames here.  The operators are plain ``DataFrame -> DataFrame``
functions; the jobs in :mod:`lakegrid.plans` read the lake tables from a
folder and chain them.
"""

import sys

from pyspark import cloudpickle

from lakegrid.session import get_session, scratch_dir

# Functions of this package that run in Python workers (Pandas UDFs, Arrow
# batch kernels) are shipped by value with the task, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["get_session", "scratch_dir"]
