"""tablekit: batch analytics and data movement on Spark DataFrames.

The library reads delimited text, JSON, JDBC and catalog tables into typed
DataFrames; filters, joins, aggregates, sorts and profiles them; runs daily
loads into partitioned warehouse tables; reshapes, upserts and bulk-loads
sparse wide-column cell data; and computes letter-frequency aggregates.
Everything is expressed with the public DataFrame and SQL APIs so that
Catalyst plans the work and the cluster scales it.

Layout:

* ``sources``   readers for text drops, JSON exports, JDBC and stored tables
* ``functions`` column expressions (parsing, text rendering, letters, keys)
* ``operators`` reusable DataFrame operators (cells, statistics, hierarchy,
  range join, warehouse)
* ``plans``     the named jobs and reports, each a function of
  ``(spark, data_dir)`` returning a DataFrame
* ``streaming`` Structured Streaming versions of the loads and monitors
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
