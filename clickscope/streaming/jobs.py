"""Structured Streaming jobs over message-topic records.

Time model: windows use the record's broker ``timestamp`` (arrival time at
the queue), which stands for the arrival-time batches of a classic
micro-batch job. Empty windows produce no row.

Nothing is lost silently. Running totals know every record they have counted
and take late ones as they come; that state grows with the stream and lives in
RocksDB. Windows close ``delay`` after the latest record. A job over archived
records fails if any came later than that, instead of leaving them out.

Visits, confirmed clicks and word shares are written once, when nothing more
can change them. After an archive's last record a closing record far behind it
is read, so that all that still waits for later records is written too.

Output: jobs write through ``changelog_sink`` (one folder per micro-batch,
replay-safe), or ``append_sink`` if they only store records, and return a
batch DataFrame over what they wrote.

Sliding windows end on multiples of the slide counted from the epoch, as
in arrival-time windowing: Spark aligns window starts, so ``startTime`` is
``(-length) mod slide``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickscope.operators.relational import pin_column
from clickscope.plans.topics import (
    CLICKS_CTE,
    CLICK_EVENTS_EXTRACT_SQL,
    RECORD_ID,
    click_event,
    parse_click_events,
    parse_click_lines,
    whole_number,
)
from clickscope.session import scratch_path, stored
from clickscope.sinks.files import sink_text
from clickscope.sources.files import read_table, table_path
from clickscope.sources.streams import TOPIC_RECORD_SCHEMA, decode_records, land_capped_archive, topic_archive_stream
from clickscope.streaming.sinks import all_rows, append_sink, changelog_sink, latest_batch, latest_rows

DELAY = "10 minutes"
TOPICS = ["app-words", "user-clicks", "click-events"]
BATCH_WINDOW = "5 seconds"


def _seconds(interval: str) -> int:
    number, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(number) * scale[unit]


def window_start_offset(length: str, slide: str) -> str:
    """``startTime`` that makes windows end on multiples of the slide."""
    return f"{(-_seconds(length)) % _seconds(slide)} seconds"


# --------------------------------------------------------------------------
# Stream operators (streaming DataFrame in, streaming DataFrame out)
# --------------------------------------------------------------------------


def unique_records(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop copies of a record. With a ``delay``, ids are forgotten that long
    after the latest record, and records that come later still are dropped."""
    if delay is None:
        return records.dropDuplicates(RECORD_ID)
    return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_ID)


def topic_stream(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == topic)


def stream_words(records: DataFrame) -> DataFrame:
    """Non-empty words of text records, with the record timestamp."""
    words = F.explode(F.split(F.col("value").cast("string"), " ", -1))
    return records.select("timestamp", words.alias("word")).where(F.col("word") != "")


def windowed_counts(
    df: DataFrame, keys: list[str], length: str = BATCH_WINDOW, slide: str | None = None
) -> DataFrame:
    """Rows per (window, keys) over ``timestamp``; tumbling unless a slide
    is given."""
    if slide is None:
        window = F.window("timestamp", length)
    else:
        window = F.window("timestamp", length, slide, window_start_offset(length, slide))
    return df.groupBy(window.alias("w"), *keys).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "n"
    )


def stream_click_lines(records: DataFrame) -> DataFrame:
    """Well-formed ``user TAB item TAB category`` records with timestamps."""
    text = F.regexp_replace(F.col("value").cast("string"), "\t+\\z", "")
    fields = F.split(text, "\t", -1)
    return (
        records.select("timestamp", fields.alias("f"))
        .where(F.size("f") == 3)
        .select("timestamp", F.get("f", 0).alias("user"), F.get("f", 1).alias("item"), F.get("f", 2).alias("category"))
    )


def stream_click_events(records: DataFrame) -> DataFrame:
    """``timestamp, uid, click_count`` of click events that have both."""
    doc = click_event(F.col("value"))
    events = records.select("timestamp", doc["uid"].alias("uid"), whole_number(doc["click_count"]).alias("click_count"))
    return events.where(F.col("uid").isNotNull() & F.col("click_count").isNotNull())


def running_clicks_state(events: DataFrame) -> DataFrame:
    """Running click total per user, kept as per-key state folded by a
    user function (one number of state per user). Intake caps bound how
    many rows of one user a single micro-batch hands to the function."""

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = state.get[0] if state.exists else 0
        for batch in batches:
            total += int(batch["click_count"].sum())
        state.update((total,))
        yield pd.DataFrame({"uid": [key[0]], "clicks": [total]})

    return events.select("uid", "click_count").groupBy("uid").applyInPandasWithState(
        fold, "uid string, clicks long", "clicks long", "update", GroupStateTimeout.NoTimeout
    )


def click_visits(clicks: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each user, reported once they have ended: a click more than
    the gap after the one before starts a new visit.

    ``clicks`` has timestamp (with a watermark), user, item and category. Clicks
    may come in any order within the watermark's delay. State holds open visits
    only, each with its distinct items and the clicks per category. Session
    windows that touch are one, so a pause of exactly the gap doesn't end a visit.

    Clicks are sent to their user's task as they are: aggregates of single clicks
    take more room than the clicks.
    """
    visit = F.session_window("timestamp", f"{gap_seconds} seconds")
    return clicks.repartition("user").groupBy(visit, "user").agg(
        F.min("timestamp").alias("visit_start"),
        F.max("timestamp").alias("visit_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.size(F.collect_set("item")).cast("long").alias("items"),
        F.mode("category", True).alias("top_category"),
    ).drop("session_window")


def _confirmations(within: int) -> Callable[[Column, Column], Column]:
    """For lists of click times and event times, in microseconds from the start
    of their slot: per click, how many events came up to ``within`` after it,
    and the time of the earliest. Found by sorting, not by comparing pairs."""

    @F.arrow_udf("array<struct<confirmations: bigint, first: bigint>>")
    def count(clicked: pa.Array, seen: pa.Array) -> pa.Array:
        def on_one_line(times: pa.Array) -> np.ndarray:
            # Slots are set so far apart that no click reaches the next one's events.
            slot = np.repeat(np.arange(len(times)), times.value_lengths().to_numpy())
            return slot * (4 * within) + times.flatten().to_numpy()

        clicks, events = on_one_line(clicked), np.sort(on_one_line(seen))
        start = np.searchsorted(events, clicks, "left")
        n = np.searchsorted(events, clicks + within, "right") - start
        first = np.append(events, 0)[start] % (4 * within)
        found = pa.StructArray.from_arrays([pa.array(n), pa.array(first, mask=n == 0)], ["confirmations", "first"])
        ends = np.cumsum(clicked.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), found)

    return count


def confirmed_clicks(clicks: DataFrame, events: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Each click with the number of events of the same user at or up to
    ``within_seconds`` after it, and the time of the earliest.

    ``clicks`` has partition, offset, user, item, category and timestamp;
    ``events`` has uid and timestamp, and both have a watermark. State holds them
    by user and slot. Slots begin every ``within_seconds`` and are twice as long,
    so the one in whose first half a click lies has all events that can confirm
    it. Once the watermark has passed a slot, its clicks are reported and it
    leaves the state. Work grows with clicks and events, not with their pairs.
    """
    within = within_seconds * 1_000_000
    click = F.struct("partition", "offset", "item", "category", F.col("timestamp").alias("clicked_at"))
    # Pinned, or the filter would parse each event's message again.
    known = pin_column(events.select("timestamp", F.col("uid").alias("user")), "user").where("user is not null")
    seen = clicks.select("timestamp", "user", click.alias("click")).unionByName(known, allowMissingColumns=True)
    slot = F.window("timestamp", f"{2 * within_seconds} seconds", f"{within_seconds} seconds")
    since = F.unix_micros("timestamp") - F.unix_micros("slot.start")
    slots = (
        seen.select(slot.alias("slot"), "timestamp", "user", "click")
        .withColumn("since", since)
        .where(F.col("click").isNull() | (F.col("since") < within))
        .groupBy("slot", "user")
        .agg(
            F.collect_list(F.when(F.col("click").isNotNull(), F.struct("click", "since"))).alias("clicks"),
            F.collect_list(F.when(F.col("click").isNull(), F.col("since"))).alias("seen"),
        )
        .where(F.size("clicks") > 0)
    )
    found = slots.withColumn("found", _confirmations(within)(F.col("clicks.since"), F.col("seen")))
    each = found.select("slot", "user", F.explode(F.arrays_zip(F.col("clicks.click").alias("click"), "found")).alias("c"))
    return each.select(
        "c.click.partition", "c.click.offset", "user", "c.click.item", "c.click.category", "c.click.clicked_at",
        "c.found.confirmations",
        F.timestamp_micros(F.unix_micros("slot.start") + F.col("c.found.first")).alias("confirmed_at"),
    )


# --------------------------------------------------------------------------
# Running a stream to its end and reading what it wrote
# --------------------------------------------------------------------------


def run_to_table(
    spark: SparkSession, stream: DataFrame, name: str, output_mode: str = "update", transform=None,
    base: str | None = None,
) -> str:
    """Run ``stream`` over all available input into a changelog table and
    return the table's path. The checkpoint sits beside the table, so the
    same ``base`` resumes where a previous run stopped. Fails if records came
    too late for their windows."""
    base = base or scratch_path(spark, name)
    # An empty first batch, so that the table can be read whatever comes.
    nothing = spark.createDataFrame([], stream.schema)
    empty = transform(nothing, -1) if transform else nothing
    empty.write.mode("ignore").parquet(f"{base}/out/batch_id=-1")
    query = changelog_sink(stream, f"{base}/out", f"{base}/checkpoint", output_mode, transform)
    query.awaitTermination()
    late = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
    if late:
        raise RuntimeError(f"{name}: {late} rows came after their window had closed; allow a longer delay")
    return f"{base}/out"


def _records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    path = table_path(data_dir, "topic_records")
    # As a pattern, which may name one file; a plain path has to be a folder.
    records = topic_archive_stream(spark, f"{path[:-1]}[{path[-1]}]")
    return records if topic is None else topic_stream(records, topic)


# A record of each topic that reads as a word, a click and an event.
_CLOSING = {"app-words": "end", "user-clicks": "\t\tend", "click-events": '{"uid": ""}'}


def run_to_end(
    spark: SparkSession, data_dir: str, results: Callable[[DataFrame], DataFrame], name: str, transform=None
) -> DataFrame:
    """All that ``results``, given the archived records as a stream, writes in
    append mode.

    Rows wait there until the watermark passes them, which the last records of
    an archive can't bring about. So the stream is resumed with one closing
    record of each topic, a year after the latest. What these would add
    themselves is never complete and never written.
    """
    base = scratch_path(spark, name)
    closing = f"{base}/closing"
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(closing)
    stream = results(_records(spark, data_dir).unionByName(topic_archive_stream(spark, closing)))
    run_to_table(spark, stream, name, "append", transform, base)

    latest = read_table(spark, data_dir, "topic_records").agg(F.coalesce(F.max("timestamp"), F.timestamp_seconds(F.lit(0))).alias("latest"))
    texts = F.explode(F.create_map(*[F.lit(text) for pair in _CLOSING.items() for text in pair])).alias("topic", "value")
    latest.select(texts, "latest").select(
        "topic", F.lit(-1).alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), (F.col("latest") + F.expr("INTERVAL 365 DAYS")).alias("timestamp"),
    ).write.mode("append").parquet(closing)
    return all_rows(spark, run_to_table(spark, stream, name, "append", transform, base))


def _windows(spark: SparkSession, counts: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Final rows of windowed ``counts``. While the archive is read, windows
    only gather in the changelog; at its end all are complete, and each is
    written once."""
    path = run_to_table(spark, counts, name)
    return stored(latest_rows(spark, path, ["window_start", "window_end", *keys]), f"{name}_complete")


def _word_windows(
    spark: SparkSession, data_dir: str, name: str, keys: list[str],
    length: str = BATCH_WINDOW, slide: str | None = None, delay: str = DELAY,
) -> DataFrame:
    words = stream_words(unique_records(_records(spark, data_dir, "app-words"), delay))
    return _windows(spark, windowed_counts(words, keys, length, slide), name, keys)


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def stream_decode_topic_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the three topics once, key and value decoded as text."""
    records = _records(spark, data_dir).where(F.col("topic").isin(*TOPICS))
    path = run_to_table(spark, decode_records(unique_records(records)), "decoded", output_mode="append")
    return all_rows(spark, path).select(*RECORD_ID, "timestamp", "key", "value")


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _word_windows(spark, data_dir, "word_counts", ["word"]).select("window_end", "word", "n")


def stream_token_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _word_windows(spark, data_dir, "word_totals", []).select("window_end", "n")


def word_shares(counts: DataFrame) -> DataFrame:
    """Each word's share of all words in its window."""
    total = F.sum("n").over(Window.partitionBy("window_end"))
    share = F.coalesce(F.try_divide(F.col("n").cast("double"), total), F.lit(0.0))
    return counts.select("window_end", "word", share.alias("share"))


def stream_word_share_job(spark: SparkSession, data_dir: str, text_prefix: str | None = None) -> DataFrame:
    """Word shares of each window once it is complete, also written by each
    non-empty batch as the text folder ``<text_prefix>-<batch id>.txt``
    (window end, word, share)."""
    prefix = text_prefix or scratch_path(spark, "word-share")

    def counts(records: DataFrame) -> DataFrame:
        return windowed_counts(stream_words(unique_records(topic_stream(records, "app-words"), DELAY)), ["word"])

    def shares(batch: DataFrame, batch_id: int) -> DataFrame:
        found = word_shares(batch)
        if batch_id >= 0 and not batch.isEmpty():
            sink_text(found, f"{prefix}-{batch_id}.txt", found.columns, mode="overwrite")
        return found

    return run_to_end(spark, data_dir, counts, "word_share", shares).drop("batch_id")


def running_words(records: DataFrame) -> DataFrame:
    """Occurrences of each word since the stream started."""
    return stream_words(unique_records(records)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def stream_running_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts; every batch writes the total of every word."""
    path = run_to_table(spark, running_words(_records(spark, data_dir, "app-words")), "running_words", "complete")
    return latest_batch(spark, path)


def stream_sliding_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _word_windows(spark, data_dir, "sliding_words", ["word"], "15 seconds", "10 seconds")
    return counts.select("window_end", "word", "n")


def with_zero_windows(counts: DataFrame, key: str, slide: str = "10 seconds") -> DataFrame:
    """Sliding counts where a key stays, with count 0, in every window from
    its first one to the last window seen. The last window end is a scalar
    subquery; each key's grid is a sequence of window ends."""
    last_end = counts.select(F.max("window_end")).scalar()
    first = counts.groupBy(key).agg(F.min("window_end").alias("first_end"))
    step = F.expr(f"INTERVAL {_seconds(slide)} SECONDS")
    grid = first.select(key, F.explode(F.sequence("first_end", last_end, step)).alias("window_end"))
    joined = grid.join(counts.select(key, "window_end", "n"), [key, "window_end"], "left")
    return joined.select("window_end", key, F.coalesce("n", F.lit(0)).alias("n"))


def stream_sliding_count_with_zeros_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _word_windows(spark, data_dir, "sliding_zero_words", ["word"], "15 seconds", "10 seconds")
    return with_zero_windows(counts, "word", "10 seconds")


def stream_user_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = stream_click_events(unique_records(_records(spark, data_dir, "click-events"), DELAY))
    sums = events.groupBy(F.window("timestamp", BATCH_WINDOW).alias("w"), "uid").agg(
        F.sum("click_count").alias("clicks")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uid", "clicks")
    return _windows(spark, sums, "user_clicks", ["uid"]).select("window_end", "uid", "clicks")


def stream_click_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    def visits(records: DataFrame) -> DataFrame:
        return click_visits(stream_click_lines(unique_records(topic_stream(records, "user-clicks"), DELAY)))

    return run_to_end(spark, data_dir, visits, "click_visits").drop("batch_id")


def stream_click_confirmations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    def confirmations(records: DataFrame) -> DataFrame:
        clicks = parse_click_lines(unique_records(topic_stream(records, "user-clicks"), DELAY), also=["timestamp"])
        events = parse_click_events(unique_records(topic_stream(records, "click-events"), DELAY), also=["timestamp"])
        return confirmed_clicks(clicks, events)

    return run_to_end(spark, data_dir, confirmations, "click_confirmations").drop("batch_id")


def top_items_in_windows(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked items per (window, category), ties by item."""
    w = Window.partitionBy("window_end", "category").orderBy(F.col("n").desc(), F.col("item"))
    ranked = counts.where(F.col("n") > 0).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("window_end", "category", "item", F.col("n").alias("click_count"))


def stream_top_items_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = stream_click_lines(unique_records(_records(spark, data_dir, "user-clicks"), DELAY))
    counts = windowed_counts(clicks, ["category", "item"], "60 seconds", "50 seconds")
    return top_items_in_windows(_windows(spark, counts, "top_items", ["category", "item"]))


def stream_union_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of one stream per topic: every row stays, copies included."""
    first, *others = [decode_records(_records(spark, data_dir, topic)) for topic in TOPICS]
    for stream in others:
        first = first.unionByName(stream)
    path = run_to_table(spark, first, "union", output_mode="append")
    return all_rows(spark, path).select(*RECORD_ID, "value")


def _per_topic_counts(batch: DataFrame, batch_id: int | None = None) -> DataFrame:
    return batch.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))


def stream_transform_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a batch computation (records per topic) to every non-empty
    micro-batch; one row per (batch, topic)."""
    path = run_to_table(spark, _records(spark, data_dir), "per_batch", "append", _per_topic_counts)
    return all_rows(spark, path).select("batch_id", "topic", "n")


def _land_capped(spark: SparkSession, data_dir: str, cap: int, topic: str | None = None) -> str:
    """Land the topic archive, or one topic of it, in files of at most ``cap``
    records of a partition each, and return their folder."""
    path = scratch_path(spark, "capped_archive")
    records = read_table(spark, data_dir, "topic_records")
    land_capped_archive(records if topic is None else topic_stream(records, topic), path, cap)
    return path


def _capped_archive(spark: SparkSession, data_dir: str, cap: int) -> DataFrame:
    """The topic archive as a stream that takes at most ``cap`` records of a
    partition per trigger."""
    return topic_archive_stream(spark, _land_capped(spark, data_dir, cap), max_files_per_trigger=1)


def stream_rate_limited_job(spark: SparkSession, data_dir: str, cap: int = 1000) -> DataFrame:
    """Records per topic, read with a cap on intake: 200 records a second per
    partition, with triggers of five seconds. Totals equal an uncapped read.

    A trigger only stores its records, so its work doesn't grow with what came
    before; copies are dropped and totals taken from all that was stored."""
    base = scratch_path(spark, "rate_limited")
    append_sink(_capped_archive(spark, data_dir, cap), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    taken = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{base}/out")
    return _per_topic_counts(unique_records(taken))


def stream_running_clicks_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = stream_click_events(unique_records(_records(spark, data_dir, "click-events")))
    path = run_to_table(spark, running_clicks_state(events), "click_state")
    return latest_rows(spark, path, ["uid"])


def _preview(n: int):
    def first_rows(batch: DataFrame, batch_id: int) -> DataFrame:
        return decode_records(batch).orderBy("topic", "partition", "offset").limit(n)

    return first_rows


def stream_batch_preview_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` records (by topic, partition, offset) of each
    micro-batch, for watching a stream; the limit is the feature."""
    path = run_to_table(spark, _records(spark, data_dir), "preview", "append", _preview(n))
    return all_rows(spark, path)


def running_word_count_from(spark: SparkSession, words: DataFrame, base: str) -> DataFrame:
    """Running word counts over a stream of records.

    State and progress live under ``base``: calling again resumes from the
    checkpoint, counting only what has not been read yet.
    """
    return latest_batch(spark, run_to_table(spark, running_words(words), "restart", "complete", base=base))


def stream_checkpoint_restart_job(spark: SparkSession, data_dir: str, cap: int = 500) -> DataFrame:
    """Running word counts of a job that is stopped after its first batch, of at
    most ``cap`` records of a partition, and started again from its checkpoint.
    It then reads all that has piled up at once."""
    base = scratch_path(spark, "restart")
    landed = _land_capped(spark, data_dir, cap, "app-words")
    query = changelog_sink(
        running_words(topic_archive_stream(spark, landed, max_files_per_trigger=1)),
        f"{base}/out", f"{base}/checkpoint", "complete", available_now=False, every="1 day",
    )
    while query.isActive and not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    return running_word_count_from(spark, topic_archive_stream(spark, landed), base)


# Reference SQL (DuckDB)
STREAM_CLICK_CONFIRMATIONS_SQL = CLICKS_CTE + f"""
, e AS ({CLICK_EVENTS_EXTRACT_SQL}),
t AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_records),
s AS (SELECT uid, timestamp AS seen_at FROM e JOIN t USING (partition, "offset") WHERE topic = 'click-events' AND uid IS NOT NULL)
SELECT c.partition, c."offset", c."user", c.item, c.category, t.timestamp AS clicked_at,
       count(s.seen_at) AS confirmations, min(s.seen_at) AS confirmed_at
FROM c JOIN t ON t.topic = 'user-clicks' AND t.partition = c.partition AND t."offset" = c."offset"
LEFT JOIN s ON s.uid = c."user" AND s.seen_at BETWEEN t.timestamp AND t.timestamp + INTERVAL 60 SECOND
GROUP BY ALL
"""
