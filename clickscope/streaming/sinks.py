"""Stream sinks, most of them built on ``foreachBatch``.

``changelog_sink`` writes every micro-batch to its own folder
``batch_id=N`` of a Parquet table, overwriting that folder, so a batch
replayed after a failure replaces its earlier output instead of adding a
copy. ``latest_rows`` reads such a table as a snapshot: the last written
row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.sinks.jdbc import write_jdbc

BatchFn = Callable[[DataFrame, int], DataFrame]


def _run(writer, checkpoint: str, available_now: bool, every: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def changelog_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    transform: BatchFn | None = None,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Write each non-empty micro-batch (optionally transformed) to
    ``path/batch_id=N``. Runs until the available input is consumed, or else
    on, with a batch ``every`` so often. Returns the started query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read more than once, but computed once
        out = transform(batch, batch_id) if transform else batch
        if not out.isEmpty():
            out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write)
    return _run(writer, checkpoint, available_now, every)


def append_sink(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the rows of every micro-batch to a Parquet table as they are, until
    the available input is consumed. Spark's log in the table makes a replayed
    batch count once. The least work per batch, for many small ones."""
    return _run(stream.writeStream.format("parquet").option("path", path), checkpoint, True)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The last row written for each key of a changelog table."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*values), F.col("batch_id")).alias("_last")
    return table.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """What the last batch wrote: with complete output, the current state."""
    table = spark.read.parquet(path)
    last = table.select(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).drop("batch_id") if last is not None else table.drop("batch_id")


def all_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a changelog table, with its ``batch_id``."""
    return spark.read.parquet(path)


def replace_batch_jdbc(
    rows: DataFrame, batch_id: int, table: str, execute: Callable[[str], None], append: Callable[[DataFrame, str], None]
) -> None:
    """Put ``rows`` in a database table as batch ``batch_id``, in place of what
    an earlier, perhaps broken-off, attempt left of it."""
    execute(f"DELETE FROM {table} WHERE batch_id = {int(batch_id)}")
    if not rows.isEmpty():
        append(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), table)


def stream_sink_jdbc(
    stream: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    execute: Callable[[str], None],
    transform: BatchFn | None = None,
    **options: str,
) -> StreamingQuery:
    """Write every micro-batch to a database table with its ``batch_id``.

    The table must exist, with that column. ``execute`` runs one statement on
    the database and commits it; a replayed batch deletes its rows that way
    before it writes them again. ``options`` are those of ``write_jdbc``.
    """

    def append(rows: DataFrame, to: str) -> None:
        write_jdbc(rows, url, to, mode="append", **options)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read more than once, but computed once
        replace_batch_jdbc(transform(batch, batch_id) if transform else batch, batch_id, table, execute, append)
        batch.unpersist()

    return _run(stream.writeStream.outputMode("update").foreachBatch(write), checkpoint, False)


def stream_sink_text(
    stream: DataFrame, prefix: str, suffix: str, checkpoint: str, cols: Sequence[str], sep: str = "\t"
) -> StreamingQuery:
    """Write one text folder per micro-batch, ``prefix-<batch_id>.suffix``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        batch.select(line.alias("value")).write.mode("overwrite").text(f"{prefix}-{batch_id}.{suffix}")

    return _run(stream.writeStream.outputMode("update").foreachBatch(write), checkpoint, True)


def console_preview(stream: DataFrame, checkpoint: str, n: int = 10, output_mode: str = "append") -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch, for watching a
    stream by hand; ``stream_batch_preview`` keeps them as a table."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", n)
        .option("truncate", False)
    )
    return _run(writer, checkpoint, False)


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], out: str) -> int:
    """Write the snapshot of a changelog table (last row per key) to
    ``out`` with the highest batch id it covers, and return that id.

    A long-running stream adds one folder per micro-batch; readers can use
    the compacted table plus only the batches written after it
    (``latest_rows_since``) instead of every folder ever written.
    """
    table = spark.read.parquet(path)
    upto = table.select(F.max("batch_id")).first()[0]
    snapshot = latest_rows(spark, path, keys).withColumn("batch_id", F.lit(upto))
    snapshot.write.mode("overwrite").parquet(out)
    return upto


def latest_rows_since(
    spark: SparkSession, compacted: str, path: str, keys: Sequence[str], upto: int
) -> DataFrame:
    """Last row per key from a compacted snapshot plus newer batches."""
    base = spark.read.parquet(compacted)
    newer = spark.read.parquet(path).where(F.col("batch_id") > upto).select(*base.columns)
    both = base.unionByName(newer)
    values = [c for c in base.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*values), F.col("batch_id")).alias("_last")
    return both.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])
