"""Photometric redshifts for very large sky catalogs, on Apache Spark.

* ``functions``: scalar formulas as Spark SQL expressions.
* ``operators``: DataFrame transformations.
* ``estimators``: estimators and models that predict a redshift density for each object.
* ``sources``: directory trees of Parquet, HDF5 and text files, and tables that support upserts.
* ``jobs``: end-to-end batch jobs, from input paths to output paths.
* ``streaming``: streaming versions of the jobs, which process files as they arrive.
* ``plans``: predefined queries over a directory of standard tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
