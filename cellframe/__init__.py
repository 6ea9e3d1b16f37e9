"""cellframe: Spark DataFrame jobs for telecom, rail-mobility, network-security and device-metric feeds.

The package is organised by layer:

- ``cellframe.sources``   readers and writers at the edges (Parquet tables, delimited text, XML, ORC, JDBC)
- ``cellframe.functions`` column expressions (number classes, time parsing, hashing, cleaning, nested values)
- ``cellframe.operators`` DataFrame -> DataFrame operators (call features, rail trips, security matching, tables)
- ``cellframe.streaming`` metric decoding and event-time rollups that run in batch or Structured Streaming
- ``cellframe.plans``     end-to-end jobs that read a folder of tables and return or write a result

Every operator is a declarative DataFrame plan, so Catalyst prunes columns, pushes filters into the scan
and plans shuffles; no operator collects data to the driver.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
