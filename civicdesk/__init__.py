"""Service-request analytics on Spark.

Incremental ingest of fetched JSON records into a month-partitioned Parquet
table, data-quality and duplicate checks, the dashboard's filtered queries and
the SQL reports, all written with the DataFrame, Spark SQL and Structured
Streaming APIs.
"""

__version__ = "0.1.0"
