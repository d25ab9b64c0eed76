"""Joins whose frequent keys are dealt over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, others: DataFrame, key: str, by: str, per_task: int = 10_000) -> DataFrame:
    """Inner join on ``key`` in which a key with many ``rows`` fills several tasks.

    The rows of a key are dealt by the hash of column ``by`` into parts of
    about ``per_task`` rows, and the ``others`` of that key are copied to each.
    """
    parts = rows.groupBy(key).agg((F.floor(F.count("*") / per_task) + 1).alias("parts"))
    dealt = rows.join(parts, key).select(rows.columns + [F.pmod(F.xxhash64(by), F.col("parts")).alias("part")])
    copied = others.join(parts, key).select(
        others.columns + [F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")]
    )
    return dealt.join(copied, [key, "part"]).drop("part")
