"""Batch readers for files and Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscope.functions.delimited import split_fields


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-per-table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, nested columns included; filters and projections
    applied later are pushed into the scan by the optimizer."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return scan_parquet(spark, table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table: one row per raw text line in column ``line``."""
    return read_table(spark, data_dir, name).select("line")


def scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of text files (a file, folder or glob), as ``line``."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def scan_delimited(
    lines: DataFrame,
    sep: str,
    fields: Mapping[str, tuple[int, str]],
    line_col: str = "line",
) -> DataFrame:
    """Pick typed fields by zero-based position from separated lines.

    ``fields`` maps an output name to ``(index, spark_type)``. Trailing
    empty fields do not count; missing positions and unreadable numbers
    give NULL. There is no quoting and no header.
    """
    parts = split_fields(F.col(line_col), sep)
    cols: list[Column] = []
    for name, (index, dtype) in fields.items():
        value = F.get(parts, index)
        if dtype != "string":
            value = value.try_cast(dtype)
        cols.append(value.alias(name))
    return lines.select(*cols)


def scan_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines; the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
