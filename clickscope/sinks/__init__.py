"""Writers: text, Parquet, CSV, JSON, JDBC and message topics."""
