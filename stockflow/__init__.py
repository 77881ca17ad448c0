"""stockflow: inventory and supplier analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``    table schemas, Parquet and delimited-file readers and writers, drop folders
* ``functions``  column expressions shared by the jobs (month keys, id text, audit text, ceilings)
* ``operators``  DataFrame-to-DataFrame operators: checks, reports, scoring, replenishment,
                 movements, transfers, keyed changes, feeds
* ``plans``      named jobs over a folder of stored tables, each ``fn(spark, base_dir) -> DataFrame``
* ``streaming``  Structured Streaming variants that reuse the batch operators
"""

__version__ = "0.1.0"
