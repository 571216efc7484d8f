"""basinlake: oil and gas production reporting and commodity-news signals on Apache Spark.

Subpackages: ``functions`` (column helpers), ``operators`` (reusable DataFrame
operators), ``sources`` (inputs, stored tables, archives, searches), ``plans``
(the computations as DataFrame functions), ``jobs`` (runnable entry points
taking a session and a source folder) and ``streaming`` (Structured Streaming
versions of the loads and summaries).
"""
