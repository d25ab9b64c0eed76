"""Kinds of messages in application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.files import read_lines

#: Date, time, level and source at the beginning of a message.
HEAD = r"\A\s*(\d\d/\d\d/\d\d)\s+(\d\d:\d\d:\d\d)\s+(\S+)\s+([^\s:]+):"


def message_patterns(lines: DataFrame) -> DataFrame:
    """Messages per level, source and pattern, with the first and last time of
    each. A pattern is the message with numbers shown as ``#`` and white space
    as single spaces. Lines without a readable head are left out."""
    part = lambda group: F.regexp_extract("line", HEAD, group)
    time = F.try_to_timestamp(F.concat(F.lit("20"), part(1), F.lit(" "), part(2)), F.lit("yyyy/MM/dd HH:mm:ss"))
    text = F.regexp_replace(F.regexp_replace("line", HEAD, ""), "[0-9]+", "#")
    messages = lines.where(F.col("line").rlike(HEAD)).select(
        part(3).alias("level"),
        part(4).alias("source"),
        F.trim(F.regexp_replace(text, r"\s+", " ")).alias("pattern"),
        time.alias("time"),
    )
    return messages.where("time is not null").groupBy("level", "source", "pattern").agg(
        F.count("*").alias("n"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )


def log_message_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_patterns(read_lines(spark, data_dir, "app_log"))


# Reference SQL (DuckDB)
LOG_MESSAGE_PATTERNS_SQL = r"""
WITH h AS (SELECT line, regexp_extract(line,
  '\A[\t\n\x0B\f\r ]*([0-9]{2}/[0-9]{2}/[0-9]{2})[\t\n\x0B\f\r ]+([0-9]{2}:[0-9]{2}:[0-9]{2})[\t\n\x0B\f\r ]+([^\t\n\x0B\f\r ]+)[\t\n\x0B\f\r ]+([^\t\n\x0B\f\r :]+):',
  ['date', 'time', 'level', 'source']) AS p FROM app_log),
m AS (SELECT p.level, p.source, try_strptime('20' || p.date || ' ' || p.time, '%Y/%m/%d %H:%M:%S') AS t,
  substr(line, strpos(line, p.source || ':') + length(p.source) + 1) AS text FROM h WHERE p.source <> '')
SELECT level, source, trim(regexp_replace(regexp_replace(text, '[0-9]+', '#', 'g'), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS pattern,
       count(*) AS n, min(t) AS first_seen, max(t) AS last_seen
FROM m WHERE t IS NOT NULL GROUP BY ALL
"""
