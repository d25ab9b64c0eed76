"""Site tracking log: daily and weekly page views and unique visitors.

A tracking line is tab-separated with at least 18 fields; field 17 holds
``yyyy-MM-dd HH:mm:ss`` and its first ten characters are the day. Views
count every kept line; visitors are distinct ``guid`` texts, an empty guid
being one visitor like any other.

Scale notes: every report is a single aggregation with map-side partial
aggregation, so a visitor holding a large share of all lines (a probe or
crawler) collapses to one row per task before the shuffle. Distinct
visitors are counted exactly through Spark's two-level distinct plan keyed
by (day, guid); the approximate variant keeps a fixed-size sketch per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.dates import week_start_sunday
from clickscope.functions.delimited import split_fields
from clickscope.sinks.files import write_partitioned
from clickscope.session import scratch_path
from clickscope.sources.files import read_lines

# Zero-based field layout of a tracking line.
TRACK_FIELDS = [
    "id", "url", "referer", "keyword", "type", "guid", "page_id",
    "module_id", "link_id", "attached_info", "session_id", "tracker_u",
    "tracker_type", "ip", "tracker_src", "cookie", "order_code",
    "track_time", "end_user_id", "first_link", "session_view_no",
    "product_id", "merchant_id", "province_id", "city_id",
]
_NUMERIC = {
    "id": "bigint", "type": "int", "page_id": "bigint",
    "session_view_no": "int", "product_id": "bigint",
    "merchant_id": "bigint", "province_id": "int", "city_id": "int",
}
_TIME_FIELD = 17
# Columns of the typed visit table.
VISIT_COLUMNS = [
    "id", "url", "referer", "guid", "session_id", "ip", "track_time",
    "end_user_id", "province_id", "city_id", "day",
]


def _kept(fields: Column) -> Column:
    return (F.size(fields) > _TIME_FIELD) & (
        F.length(F.get(fields, _TIME_FIELD)) >= 10
    )


def parse_visits(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Kept tracking lines as ``day, url, guid`` (exact texts)."""
    fields = split_fields(F.col(line_col), "\t")
    return (
        lines.select(fields.alias("f"))
        .where(_kept(F.col("f")))
        .select(
            F.substring(F.get("f", _TIME_FIELD), 1, 10).alias("day"),
            F.get("f", 1).alias("url"),
            F.get("f", 5).alias("guid"),
        )
    )


def parse_track_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Kept tracking lines as a typed record of all 25 fields plus ``day``.

    Numeric fields that are empty or unreadable become NULL; text fields
    keep their exact text; ``track_time`` ignores a trailing fraction.
    """
    fields = split_fields(F.col(line_col), "\t")
    cols = []
    for index, name in enumerate(TRACK_FIELDS):
        value = F.get("f", index)
        if name in _NUMERIC:
            value = value.try_cast(_NUMERIC[name])
        elif name == "track_time":
            value = F.try_to_timestamp(
                F.substring(value, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")
            )
        cols.append(value.alias(name))
    day = F.substring(F.get("f", _TIME_FIELD), 1, 10).alias("day")
    return (
        lines.select(fields.alias("f"))
        .where(_kept(F.col("f")))
        .select(*cols, day)
    )


def daily_pv_uv(visits: DataFrame) -> DataFrame:
    """Page views and exact unique visitors per day, from one parse."""
    return visits.groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("guid").alias("uv")
    )


def daily_pv(visits: DataFrame) -> DataFrame:
    return visits.groupBy("day").agg(F.count(F.lit(1)).alias("pv"))


def daily_uv(visits: DataFrame) -> DataFrame:
    return visits.groupBy("day").agg(F.count_distinct("guid").alias("uv"))


def _visitor() -> Column:
    """The guid as a sketch counts it. Sketches pass over empty text, but an
    empty guid is a visitor, so every guid gets a character in front."""
    return F.concat(F.lit("g"), F.col("guid"))


def daily_uv_approx(visits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact views and sketch-estimated visitors per day.

    An HLL sketch of 2^lg_config_k registers per day keeps memory fixed
    however many visitors a day has (relative error about 1/128 at the
    default); sketches could also be stored and merged across days.
    """
    return visits.groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_visitor(), lg_config_k)).alias(
            "uv_approx"
        ),
    )


def daily_uv_sketches(visits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per day: exact views and a mergeable HLL sketch of visitors
    (``sketch``, binary). Store these once; any longer period's visitors
    come from merging daily sketches, without reading the log again."""
    return visits.groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg(_visitor(), lg_config_k).alias("sketch")
    )


def weekly_uv_from_sketches(sketches: DataFrame) -> DataFrame:
    """Views and estimated visitors per Sunday-to-Saturday week, merged
    from stored daily sketches."""
    week = week_start_sunday(F.try_to_date("day", "yyyy-MM-dd"))
    return (
        sketches.where(week.isNotNull())
        .groupBy(week.alias("week_start"))
        .agg(
            F.sum("pv").alias("pv"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv_approx"),
        )
    )


def daily_visitor_pairs(visits: DataFrame) -> DataFrame:
    """Distinct (day, guid) pairs."""
    return visits.select("day", "guid").distinct()


def weekly_pv_uv(visits: DataFrame) -> DataFrame:
    """Views and distinct visitors per Sunday-to-Saturday week.

    Days that are not real dates are left out.
    """
    dated = visits.select(
        F.try_to_date("day", "yyyy-MM-dd").alias("d"), "guid"
    ).where(F.col("d").isNotNull())
    week = week_start_sunday(F.col("d"))
    return dated.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("guid").alias("uv")
    )


def first_records(lines: DataFrame, n: int = 10) -> DataFrame:
    """Preview: the ``n`` kept lines with the smallest whole-number ids. Ties
    go by the other columns, so the result is the same on every run."""
    text = lambda i: F.get("f", i)
    return (
        lines.select(split_fields(F.col("line"), "\t").alias("f"))
        .where(_kept(F.col("f")))
        .select(
            text(0).try_cast("bigint").alias("id"),
            text(1).alias("url"),
            text(5).alias("guid"),
            text(_TIME_FIELD).alias("track_time"),
        )
        .where(F.col("id").isNotNull())
        .orderBy("id", "track_time", "url", "guid")
        .limit(n)
    )


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines that are too short to carry a day, unchanged."""
    return lines.where(~_kept(split_fields(F.col("line"), "\t"))).select("line")


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def visits_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_visits(read_lines(spark, data_dir, "track_log"))


def daily_pv_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: one row per day with views and unique visitors."""
    return daily_pv_uv(visits_from(spark, data_dir))


def daily_pv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_pv(visits_from(spark, data_dir))


def daily_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_uv(visits_from(spark, data_dir))


def daily_uv_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_uv_approx(visits_from(spark, data_dir))


def daily_visitor_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_visitor_pairs(visits_from(spark, data_dir))


def weekly_pv_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_pv_uv(visits_from(spark, data_dir))


def track_log_first_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_records(read_lines(spark, data_dir, "track_log"))


def track_log_ingest_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write typed tracking records as a table partitioned by day and
    return the table as read back. Rerunning a day replaces that day. Lines
    too short to carry a day are kept beside it, in ``<path>-rejected``."""
    lines = read_lines(spark, data_dir, "track_log")
    records = parse_track_records(lines).select(*VISIT_COLUMNS)
    path = out_path or scratch_path(spark, "track_visits")
    write_partitioned(records, path, ["day"])
    short_lines(lines).write.mode("overwrite").text(f"{path}-rejected")
    # Read with the written schema so ``day`` stays text (partition-type
    # inference would turn it into a date).
    return spark.read.schema(records.schema).parquet(path)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact reports
# --------------------------------------------------------------------------

_VISITS_SQL = """
WITH f AS (
  SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM track_log
), v AS (
  SELECT substr(f[18], 1, 10) AS day, f[2] AS url, f[6] AS guid
  FROM f WHERE len(f) >= 18 AND length(f[18]) >= 10
)
"""

DAILY_PV_UV_SQL = _VISITS_SQL + """
SELECT day, count(*) AS pv, count(DISTINCT guid) AS uv FROM v GROUP BY day
"""

DAILY_PV_SQL = _VISITS_SQL + "SELECT day, count(*) AS pv FROM v GROUP BY day"

DAILY_UV_SQL = _VISITS_SQL + (
    "SELECT day, count(DISTINCT guid) AS uv FROM v GROUP BY day"
)

DAILY_VISITOR_PAIRS_SQL = _VISITS_SQL + "SELECT DISTINCT day, guid FROM v"

WEEKLY_PV_UV_SQL = _VISITS_SQL + """
, d AS (SELECT try_strptime(day, '%Y-%m-%d')::DATE AS d, guid FROM v)
SELECT (d - CAST(dayofweek(d) AS INTEGER))::DATE AS week_start,
       count(*) AS pv, count(DISTINCT guid) AS uv
FROM d WHERE d IS NOT NULL GROUP BY 1
"""

TRACK_LOG_FIRST_ROWS_SQL = """
WITH f AS (
  SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM track_log
), r AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS url, f[6] AS guid, f[18] AS track_time
  FROM f WHERE len(f) >= 18 AND length(f[18]) >= 10
)
SELECT * FROM r WHERE id IS NOT NULL ORDER BY id, track_time, url, guid LIMIT 10
"""

TRACK_LOG_INGEST_SQL = """
WITH f AS (
  SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM track_log
)
SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS url, f[3] AS referer, f[6] AS guid, f[11] AS session_id, f[14] AS ip,
       try_strptime(substr(f[18], 1, 19), '%Y-%m-%d %H:%M:%S') AS track_time, f[19] AS end_user_id,
       TRY_CAST(f[24] AS INTEGER) AS province_id, TRY_CAST(f[25] AS INTEGER) AS city_id, substr(f[18], 1, 10) AS day
FROM f WHERE len(f) >= 18 AND length(f[18]) >= 10
"""
