"""reelrank: ratings analytics and recommendation jobs on Apache Spark.

The package turns raw rating, catalogue, credit, tag, member and playback
tables into the tables a recommendation service needs: validated current
ratings, popularity rankings, reproducible splits, matrix-factorisation
models with their evaluation, neighbourhood and content-based lists,
behaviour-based lists and streaming maintenance of the same tables.

Layout
------
``sources``    readers with declared schemas (Parquet tables, CSV files, landing lines)
``functions``  column expressions (validation rules, text normalisation, UTC calendar, hashing)
``operators``  DataFrame -> DataFrame building blocks (cleaning, statistics, top-k,
               splits, factorisation, pairwise similarity, sketches, sessions)
``plans``      named jobs: ``job(spark, data_dir, **params) -> DataFrame``
``streaming``  Structured Streaming versions of the ingest and maintenance jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so Arrow UDFs
# run on executors whether or not the package is installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
