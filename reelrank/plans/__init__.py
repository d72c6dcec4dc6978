"""Named jobs.

Every job has the signature ``job(spark, data_dir, **params) -> DataFrame``:
it reads the service tables from ``data_dir`` (one ``<table>.parquet`` per
table), runs as Spark DataFrame plans and returns the result.  Jobs whose
output other systems read also write it under the output root
(:func:`reelrank.session.output_root`) and return the written table.

Modules group the jobs by subject; the ``*_SQL`` constants beside them state
the same results in DuckDB's SQL over the raw tables, as executable
specifications for the tests.
"""
