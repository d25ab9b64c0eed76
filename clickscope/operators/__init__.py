"""DataFrame-to-DataFrame building blocks: ranking, range lookups, relational helpers."""
