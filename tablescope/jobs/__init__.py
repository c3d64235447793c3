"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns its result as a DataFrame.  Jobs whose purpose
includes persisting a table write it under the session's output root (see
:mod:`tablescope.sources.tables`) and return the written copy.  Where a job's
result can be stated in SQL, the module holds that statement as a constant
named after what it computes; the tests run it in DuckDB and compare.
"""
