"""Spending records: positional ingest, quarantine, top amounts per name
and a calendar spine per sales channel.

A spending line is ``txn_id TAB yyyy-MM-dd TAB name TAB money TAB
channel``; trailing empty fields do not count. Lines with fewer than four
fields are left out. An empty amount reads as zero; one that is not a number
reads as NULL and goes to the quarantine besides, so its other fields still
count where they are used.

Scale notes: one name holds about a third of all lines. Top-n per name
runs as a window with a partial ``WindowGroupLimit`` before the shuffle,
so each task forwards at most n rows for that name; the salted variant
spreads the name over several tasks first. The date spine is bounded by
the calendar span per channel, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.delimited import split_fields
from clickscope.operators.ranking import top_values_bounded, top_values_per_key, top_values_salted
from clickscope.sources.files import read_lines

# Money written as a decimal number, with or without an exponent.
AMOUNT_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select("line", split_fields(F.col("line"), "\t").alias("f"))


def parse_spend(lines: DataFrame) -> DataFrame:
    """Lines with four or more fields as ``txn_id, day, name, money, channel``."""
    text = F.get("f", 3)
    money = F.when(text == "", F.lit(0.0)).when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))
    return _fields(lines).where(F.size("f") >= 4).select(
        F.get("f", 0).alias("txn_id"),
        F.get("f", 1).alias("day"),
        F.get("f", 2).alias("name"),
        money.alias("money"),
        F.get("f", 4).alias("channel"),
    )


def rejected_spend(lines: DataFrame) -> DataFrame:
    """Unchanged lines with too few ``fields`` or an unreadable ``money``."""
    text = F.get("f", 3)
    reason = F.when(F.size("f") < 4, F.lit("fields")).when(
        (text != "") & ~text.rlike(AMOUNT_PATTERN), F.lit("money")
    )
    return _fields(lines).select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def date_spine(spend: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase date of each
    channel (inclusive); lines without a channel or a real date are left out."""
    dated = spend.select(
        "channel",
        F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("day", "yyyy-MM-dd")).alias("d"),
    ).where(F.col("channel").isNotNull() & F.col("d").isNotNull())
    bounds = dated.groupBy("channel").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return bounds.select("channel", F.explode(F.sequence("lo", "hi")).alias("day"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def spend_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_spend(read_lines(spark, data_dir, "spend_log"))


def known_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_from(spark, data_dir).where(F.col("money").isNotNull())


def spend_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_from(spark, data_dir).select("name", "money")


def spend_rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_spend(read_lines(spark, data_dir, "spend_log"))


def top_spend_per_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_values_per_key(known_amounts(spark, data_dir), "name", "money", 2, "top_values")


def top_spend_per_name_salted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_values_salted(known_amounts(spark, data_dir), "name", "money", 2, out="top_values")


def top_scores_bounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_values_bounded(known_amounts(spark, data_dir), "name", "money", 5, "top_values")


def spend_date_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_spine(spend_from(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

SPEND_CTE = """
WITH f AS (
  SELECT line, CASE WHEN line = '' THEN [''] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM spend_log
), g AS (
  SELECT line, f, regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
  FROM f
), s AS (
  SELECT f[1] AS txn_id, f[2] AS day, f[3] AS name,
         CASE WHEN f[4] = '' THEN 0.0 WHEN is_number THEN TRY_CAST(f[4] AS DOUBLE) END AS money,
         f[5] AS channel
  FROM g WHERE len(f) >= 4
)
"""

SPEND_INGEST_SQL = SPEND_CTE + "SELECT name, money FROM s"
SPEND_REJECTED_LINES_SQL = SPEND_CTE + """
SELECT line, CASE WHEN len(f) < 4 THEN 'fields' ELSE 'money' END AS reason
FROM g WHERE len(f) < 4 OR (f[4] <> '' AND NOT is_number)
"""
TOP_SPEND_PER_NAME_SQL = SPEND_CTE + """
SELECT name, list(money ORDER BY money DESC)[1:2] AS top_values FROM s WHERE money IS NOT NULL GROUP BY name
"""
TOP_SCORES_BOUNDED_SQL = SPEND_CTE + """
SELECT name, list(money ORDER BY money DESC)[1:5] AS top_values FROM s WHERE money IS NOT NULL GROUP BY name
"""
SPEND_DATE_SPINE_SQL = SPEND_CTE + """
, d AS (
  SELECT channel, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(day, '%Y-%m-%d')::DATE END AS d
  FROM s
), b AS (SELECT channel, min(d) AS lo, max(d) AS hi FROM d
         WHERE channel IS NOT NULL AND d IS NOT NULL GROUP BY channel)
SELECT channel, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b
"""
