"""Stream sources: message topics, archived topic records and sockets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a message-queue record, as the Kafka source delivers them.
TOPIC_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
)


def kafka_options(
    servers: str,
    topics: Sequence[str] | None = None,
    starting: str | Mapping[str, Mapping[int, int]] = "earliest",
    max_offsets_per_trigger: int | None = None,
    assign: Mapping[str, Sequence[int]] | None = None,
) -> dict[str, str]:
    """Options for the Kafka source.

    Either subscribe to ``topics`` or ``assign`` explicit partitions.
    ``starting`` is ``earliest``, ``latest`` or per-partition offsets
    ``{topic: {partition: offset}}`` (inclusive). ``max_offsets_per_trigger``
    caps intake per micro-batch: rate x partitions x trigger seconds.
    """
    import json

    opts = {"kafka.bootstrap.servers": servers}
    if assign is not None:
        opts["assign"] = json.dumps({t: list(ps) for t, ps in assign.items()})
    elif topics:
        opts["subscribe"] = ",".join(topics)
    else:
        raise ValueError("give topics or assign")
    if isinstance(starting, str):
        opts["startingOffsets"] = starting
    else:
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting.items()}
        )
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def decode_records(records: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text, record metadata kept. Bytes that aren't
    valid UTF-8 become the replacement character."""
    return records.select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "timestamp",
    )


def kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """Subscribe to topics (see ``kafka_options``); needs the Kafka
    connector on the classpath."""
    return spark.readStream.format("kafka").options(**kafka_options(**options)).load()


def topic_archive_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Archived topic records (``path`` is a folder of Parquet files, or a
    pattern for files or folders) read as a stream; in a folder, new files are picked up as they land.
    ``max_files_per_trigger`` caps intake per micro-batch."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def land_capped_archive(records: DataFrame, path: str, cap: int) -> None:
    """Archive records in files that hold at most ``cap`` records of each topic
    partition, by offset. A stream that takes one file per trigger then never
    takes more. Copies are equal and are landed once."""
    chunk = F.floor(F.col("offset") / cap)
    records.distinct().repartition(chunk).withColumn("chunk", chunk).write.partitionBy("chunk").parquet(path)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket with their arrival time
    (``value, timestamp``); for testing and demos, not fault tolerant."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
    )


def replay_options(servers: str, topic: str, offsets: Mapping[int, int]) -> dict[str, str]:
    """Options for re-reading only the listed partitions of ``topic``, each
    from its start offset (inclusive) up to the latest record."""
    opts = kafka_options(
        servers, assign={topic: sorted(offsets)}, starting={topic: dict(offsets)}
    )
    opts["endingOffsets"] = "latest"
    return opts


def read_topic_from_offsets(
    spark: SparkSession, servers: str, topic: str, offsets: Mapping[int, int]
) -> DataFrame:
    """Batch read of a live topic from given offsets, decoded, with record
    metadata; one task per Kafka partition. Needs the Kafka connector."""
    records = spark.read.format("kafka").options(**replay_options(servers, topic, offsets)).load()
    return decode_records(records)
