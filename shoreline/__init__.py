"""shoreline: land operational tables, check them, and turn them into reports with Spark.

The package is a set of composable DataFrame functions:

* ``functions`` - column expressions (predicates, bands, text tokens, clickstream labels)
* ``operators`` - DataFrame transforms (aggregations, sessions, quality checks, feed parsing)
* ``sources`` - readers and writers (Parquet, CSV, text files, JDBC, catalog tables)
* ``plans`` - end-to-end jobs (snapshot and incremental ingest, customer analysis,
  validated publishing)
* ``streaming`` - Structured Streaming ingest and running aggregates

Every function takes the caller's ``SparkSession`` or ``DataFrame``; planning and execution
are left to Spark.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
