"""tablefeed: typed warehouse tables from CSV deliveries, on Spark.

The library turns raw delivery files and frames into typed tables (trim,
null markers, header detection, type inference, column naming), keeps those
tables current with key-based, watermark and upsert appends, exchanges data
with external databases over JDBC, and answers SQL through an expiring
result cache.  Every step is a DataFrame or Spark SQL job; only metadata
(header cells, one-row profiles, counts) ever reaches the Spark driver.
"""

__version__ = "0.1.0"
