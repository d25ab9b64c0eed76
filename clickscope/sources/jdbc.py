"""Relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    **properties: str,
) -> dict[str, str]:
    """Options for reading ``table``; with a numeric ``partition_column``
    and its bounds, Spark reads ``num_partitions`` ranges in parallel
    instead of one connection pulling the whole table."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **properties}
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need bounds and a partition count")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Read a database table (see ``jdbc_read_options``); filters and
    projections on the result are pushed into the database query."""
    return spark.read.format("jdbc").options(**jdbc_read_options(url, table, **options)).load()


def bounds_query(table: str, column: str) -> str:
    """A derived table giving the lowest and highest value of ``column``."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"


def read_jdbc_partitioned(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int, **properties: str
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the numeric
    ``column``, asking the database for the column's bounds first (one
    small query), so no single connection pulls the whole table."""
    bounds = read_jdbc(spark, url, bounds_query(table, column), **properties).first()
    if bounds is None or bounds["lo"] is None:
        return read_jdbc(spark, url, table, **properties)
    return read_jdbc(
        spark, url, table,
        partition_column=column,
        lower_bound=int(bounds["lo"]),
        upper_bound=int(bounds["hi"]) + 1,
        num_partitions=num_partitions,
        **properties,
    )
