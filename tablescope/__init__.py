"""tablescope: automated exploratory analysis of large tables on Apache Spark.

Every operator is a plain function from DataFrames to DataFrames.  The heavy
work (scans, partial aggregates, shuffles, windows) runs inside Spark; the
driver only ever sees per-column metadata that decides an output schema.

Subpackages:

* ``functions``  - reusable column expressions (NaN handling, parsing, stats)
* ``operators``  - profiling, cleaning, correlation, chart data, filters, rows
* ``sources``    - readers and writers: uploaded CSV bodies, HTML/Office/PDF
                   table extraction, CSV export, versioned table stores
* ``plans``      - composite analyses built from the operators
* ``streaming``  - Structured Streaming jobs
* ``jobs``       - ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
