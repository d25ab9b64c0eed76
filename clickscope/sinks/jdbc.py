"""Writing tables to relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_write_options(url: str, table: str, batch_size: int = 500, column_types: str | None = None, **properties: str) -> dict[str, str]:
    """Options for writing ``table``; ``column_types`` sets the database
    column types Spark uses when it creates the table."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), **properties}
    if column_types:
        opts["createTableColumnTypes"] = column_types
    return opts


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options) -> None:
    """Copy ``df`` into a database table; ``overwrite`` replaces what was
    there, so running the copy twice leaves one copy. Each task writes its
    partition over its own connection in batches."""
    df.write.format("jdbc").mode(mode).options(**jdbc_write_options(url, table, **options)).save()


