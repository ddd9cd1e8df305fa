"""parcelflow: a Spark-native workflow for property parcels, their sales and valuation error.

The library takes a county assessor extract (one row per parcel), a sales feed (one row per
recorded sale, with the signed log error of an automated valuation) and seven code lookups
through to an evaluated model:

    acquire -> profile -> clean -> derive -> split -> scale -> correlate / test
            -> cluster -> regress -> evaluate

Every step is a DataFrame job.  Only small fitted state (quantiles, fences, min/max, level
lists, centroids, coefficients) ever reaches the Spark driver.

Packages
--------
``sources``     typed readers and writers: Parquet tables, CSV, JDBC, cached results
``functions``   column expressions and numeric helpers (missing values, derived measures,
                exact and approximate quantiles, Student's t tail)
``operators``   schema-agnostic DataFrame operators (joins, profiling, cleaning, features,
                statistics, distributions, k-means, regression)
``plans``       the parcel and sales jobs, each a function of ``(spark, data_dir)``
``streaming``   Structured Streaming jobs over the sales feed

Functions that run in Python workers are pickled by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
