"""Readers: line tables, text, delimited, JSON, Parquet, catalog, JDBC, streams."""
