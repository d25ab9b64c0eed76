"""Archived message-queue records: click lines, click-event JSON, replay
from offsets and publishing as messages.

A record is identified by (topic, partition, offset); the archive may hold
identical copies of a record, which count once.

Click lines are ``user TAB item TAB category``; trailing tabs are removed
and exactly three fields are required. Click events are JSON objects with
``uid``, ``event_time`` (epoch ms), ``os_type`` and ``click_count``;
single-quoted names and strings are accepted and ``3`` and ``3.0`` both
read as the count 3.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.dates import format_instant
from clickscope.operators.ranking import rank_top_n
from clickscope.operators.relational import count_by_key
from clickscope.sources.files import read_table

RECORD_ID = ["topic", "partition", "offset"]
CLICK_EVENT_FIELDS = "uid:string,event_time:string,os_type:string,click_count:string"
# Start offsets replayed by default: partition -> first offset (inclusive).
REPLAY_OFFSETS = {0: 100, 1: 200, 2: 0, 3: 500}


def unique_records(records: DataFrame, topic: str | None = None, also: Sequence[str] = ()) -> DataFrame:
    """One row per (topic, partition, offset) with its value and the columns
    named by ``also``, optionally for one topic. Copies are equal, so ``distinct`` finds them by hashing; picking
    one row per id would sort whole records instead."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.select(*RECORD_ID, "value", *also).distinct()


# Field layout of click messages: tab-separated user, item, category.
CLICK_LAYOUT = ["user", "item", "category"]


def parse_click_lines(
    records: DataFrame, sep: str = "\t", layout: list[str] = CLICK_LAYOUT, also: Sequence[str] = ()
) -> DataFrame:
    """Well-formed click messages as ``partition, offset`` plus the fields
    named by ``layout`` (for example ``user, brand, model`` with ``,``) and
    the record columns named by ``also``; trailing separators are removed and other field counts are dropped."""
    quoted = re.escape(sep)
    text = F.regexp_replace(F.col("value").cast("string"), f"(?:{quoted})+\\z", "")
    fields = F.split(text, quoted, -1)
    return (
        records.select("partition", "offset", fields.alias("f"), *also)
        .where(F.size("f") == len(layout))
        .select("partition", "offset", *[F.get("f", i).alias(name) for i, name in enumerate(layout)], *also)
    )


def top_items_per_category(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked items per category; ties by item ascending."""
    counts = clicks.groupBy("category", "item").agg(F.count(F.lit(1)).alias("click_count"))
    return rank_top_n(counts, "category", [F.col("click_count").desc(), F.col("item")], n)


def encode_click_messages(clicks: DataFrame, topic: str = "clicks-csv") -> DataFrame:
    """Unkeyed comma-separated messages ready for a topic sink."""
    return clicks.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.concat_ws(",", "user", "item", "category").alias("value"),
    )


def click_event(value: Column) -> Column:
    """The fields of a click-event message, or NULL if its whole text is not
    one JSON object. Read as a list of one: text after the object then makes
    the list invalid instead of being passed over."""
    as_list = F.concat(F.lit("["), value.cast("string"), F.lit("]"))
    found = F.from_json(as_list, f"array<struct<{CLICK_EVENT_FIELDS}>>", {"allowSingleQuotes": "true"})
    return F.when(F.size(found) == 1, F.get(found, 0))


def whole_number(text: Column) -> Column:
    """A count written ``3`` or ``3.0``, exact up to the range of a bigint."""
    return text.try_cast("decimal(38,6)").try_cast("bigint")


def parse_click_events(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Typed fields of click-event JSON, and the record columns named by
    ``also``; unparsable text gives NULLs."""
    doc = click_event(F.col("value"))
    return records.select("partition", "offset", doc.alias("doc"), *also).select(
        "partition", "offset",
        F.col("doc.uid").alias("uid"),
        whole_number(F.col("doc.event_time")).alias("event_time"),
        F.col("doc.os_type").alias("os_type"),
        whole_number(F.col("doc.click_count")).alias("click_count"),
        *also,
    )


def event_time_labels(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Day, month and full-time labels of distinct event times in ``tz``."""
    times = events.select("event_time").where(F.col("event_time").isNotNull()).distinct()
    ts = F.timestamp_millis("event_time")
    return times.select(
        "event_time",
        format_instant(ts, "yyyy-MM-dd", tz).alias("day"),
        format_instant(ts, "yyyyMM", tz).alias("month"),
        format_instant(ts, "yyyy-MM-dd HH:mm:ss.SSS", tz).alias("full"),
    )


def replay_from_offsets(
    records: DataFrame, topic: str, offsets: Mapping[int, int] = REPLAY_OFFSETS
) -> DataFrame:
    """Records of the listed partitions from each start offset (inclusive),
    with metadata; other partitions are not read. The start table is a
    literal of one row per listed partition, so it is broadcast."""
    starts = records.sparkSession.createDataFrame(
        [(int(p), int(o)) for p, o in offsets.items()], "partition int, start bigint"
    )
    picked = (
        records.where(F.col("topic") == topic)
        .where(F.col("partition").isin(*offsets) & (F.col("offset") >= min(offsets.values(), default=0)))
        .join(F.broadcast(starts), "partition")
        .where(F.col("offset") >= F.col("start"))
    )
    return picked.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    ).distinct()


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def records_from(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return unique_records(read_table(spark, data_dir, "topic_records"), topic)


def clicks_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_click_lines(records_from(spark, data_dir, "user-clicks"))


def well_formed_click_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks_from(spark, data_dir)


def click_counts_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_key(clicks_from(spark, data_dir), "user")


def top_items_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_per_category(clicks_from(spark, data_dir))


def publish_click_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages a publish run sends (see ``sinks.messages``)."""
    return encode_click_messages(clicks_from(spark, data_dir))


def click_events_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_click_events(records_from(spark, data_dir, "click-events"))


def event_time_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_time_labels(click_events_extract_job(spark, data_dir), "UTC")


def replay_from_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_from_offsets(read_table(spark, data_dir, "topic_records"), "user-clicks")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

CLICKS_CTE = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic = 'user-clicks'),
f AS (SELECT partition, "offset", string_split(rtrim(decode(value), chr(9)), chr(9)) AS f FROM r),
c AS (SELECT partition, "offset", f[1] AS "user", f[2] AS item, f[3] AS category FROM f WHERE len(f) = 3)
"""

WELL_FORMED_CLICK_LINES_SQL = CLICKS_CTE + "SELECT * FROM c"
CLICK_COUNTS_BY_KEY_SQL = CLICKS_CTE + 'SELECT "user", count(*) AS n FROM c GROUP BY 1'
TOP_ITEMS_PER_CATEGORY_SQL = CLICKS_CTE + """
, n AS (SELECT category, item, count(*) AS click_count FROM c GROUP BY 1, 2)
SELECT category, item, click_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY click_count DESC, item) AS rank FROM n)
WHERE rank <= 3
"""
PUBLISH_CLICK_MESSAGES_SQL = CLICKS_CTE + """
SELECT 'clicks-csv' AS topic, NULL::VARCHAR AS key, "user" || ',' || item || ',' || category AS value FROM c
"""
REPLAY_FROM_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic = 'user-clicks'),
s AS (SELECT * FROM (VALUES (0, 100), (1, 200), (2, 0), (3, 500)) t(partition, start))
SELECT r.topic, r.partition, r."offset", decode(r.key) AS key, decode(r.value) AS value
FROM r JOIN s USING (partition) WHERE r."offset" >= s.start
"""

CLICK_EVENTS_EXTRACT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic = 'click-events'),
t AS (SELECT partition, "offset", decode(value) AS v FROM r),
j AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(v) THEN v
              WHEN json_valid(replace(v, chr(39), '"')) THEN replace(v, chr(39), '"') END AS doc
  FROM t
)
SELECT partition, "offset",
       json_extract_string(doc, '$.uid') AS uid,
       TRY_CAST(TRY_CAST(json_extract_string(doc, '$.event_time') AS DECIMAL(38, 6)) AS BIGINT) AS event_time,
       json_extract_string(doc, '$.os_type') AS os_type,
       TRY_CAST(TRY_CAST(json_extract_string(doc, '$.click_count') AS DECIMAL(38, 6)) AS BIGINT) AS click_count
FROM j
"""

EVENT_TIME_LABELS_SQL = f"""
WITH e AS ({CLICK_EVENTS_EXTRACT_SQL})
SELECT DISTINCT event_time,
       strftime(epoch_ms(event_time), '%Y-%m-%d') AS day,
       strftime(epoch_ms(event_time), '%Y%m') AS month,
       strftime(epoch_ms(event_time), '%Y-%m-%d %H:%M:%S.%g') AS "full"
FROM e WHERE event_time IS NOT NULL
"""
