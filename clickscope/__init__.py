"""PySpark library for log and clickstream analytics.

The package turns raw web access logs, tracking beacons, site tracking
lines, spending records, shop reviews, application logs and archived
message-queue records into typed tables, and computes reports over them:
page views and unique visitors, traffic and status reports, IP geography,
calendar dimensions, tag profiles, word counts and per-key rankings.
Streaming variants run on Structured Streaming.

Layout:

- ``sources``   readers for line tables, delimited text, JSON, Parquet,
                catalog tables, JDBC, sockets and message topics
- ``sinks``     writers for text, Parquet, CSV, JSON, JDBC and topics
- ``functions`` column expressions (parsers, IPv4, dates, JSON)
- ``operators`` DataFrame-to-DataFrame building blocks (ranking,
                range lookups, relational helpers)
- ``plans``     the jobs: each public ``(spark, data_dir)`` function
                reads the tables it needs and returns a DataFrame
- ``streaming`` Structured Streaming operators and jobs
"""

from clickscope.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
