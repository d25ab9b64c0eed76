"""Tables registered in the session catalog (metastore)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read ``db.table`` from the catalog; partition filters prune files."""
    return spark.read.table(name)


def register_parquet_table(spark: SparkSession, path: str, name: str) -> str:
    """Make Parquet files known to the catalog under a name of their own that
    starts with ``name``, and return it. The files stay where they are."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(table, path=path, source="parquet")
    return table


def save_catalog_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Save ``df`` as a catalog table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def sql_over_views(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL where each keyword DataFrame is usable as ``{name}``,
    without registering global views; ``args`` binds ``:name`` markers."""
    return spark.sql(sql, args=args, **frames)
