"""Batch writers for files and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Write ``df`` partitioned by columns, replacing only the partitions
    present in ``df`` (dynamic overwrite), so rerunning a day replaces
    that day and leaves the others alone."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def sink_text(
    df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write delimited text lines as part files; NULL becomes empty text."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode(mode).text(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save as Parquet; by default fails when the path exists."""
    df.write.mode(mode).parquet(path)


def sink_csv(
    df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists"
) -> None:
    df.write.mode(mode).option("header", header).csv(path)


def sink_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines, one object per row."""
    df.write.mode(mode).json(path)
