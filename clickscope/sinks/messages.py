"""Publishing rows as messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_json(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unkeyed messages whose value is a JSON object of ``cols``."""
    return df.select(F.lit(None).cast("string").alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def encode_delimited(df: DataFrame, cols: list[str], sep: str = ",") -> DataFrame:
    """Unkeyed messages whose value joins ``cols`` with ``sep``."""
    return df.select(F.lit(None).cast("string").alias("key"), F.concat_ws(sep, *cols).alias("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``key, value`` rows to ``topic``; needs the Kafka connector."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
