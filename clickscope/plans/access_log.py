"""Web access logs: ingest, quarantine and traffic reports.

Raw lines are validated against the log pattern; valid lines become a
typed request table and the rest are kept unchanged in a quarantine, so
the two together are the whole input. Reports read the typed rows.

Scale notes: parsing is a narrow, codegen'd projection (regular
expressions run JVM-side, and only the groups a report needs are
extracted). Per-key reports aggregate partially before the shuffle, so
the crawler that holds a tenth of all lines shrinks to one row per task.
Distinct-client and geography reports reduce lines to distinct client
texts before any join. ``access_log_report`` computes all of its
sections in one scan with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.access_log import (
    ACCESS_FIELDS,
    access_field,
    is_valid_access_line,
    request_time,
)
from clickscope.functions.dates import format_instant, wall_clock
from clickscope.operators.ranking import top_k_by_count
from clickscope.operators.relational import count_by_key, count_rows, frequent_keys
from clickscope.operators.timeline import peak_in_span
from clickscope.plans.geo import CITY_RANGES_CTE, enrich_geo, ipv4_long_sql
from clickscope.session import ensure_checkpoint_dir, scratch_path
from clickscope.sources.files import read_lines, read_table


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines as the nine typed columns, verbatim (no trimming,
    decoding or case change). Repeated lines stay repeated."""
    line = F.col(line_col)
    return lines.where(is_valid_access_line(line)).select(
        *[access_field(line, name).alias(name) for name, _, _ in ACCESS_FIELDS]
    )


def rejected_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that fail the pattern, exactly as read (empty lines included)."""
    return lines.where(~is_valid_access_line(F.col(line_col))).select(
        F.col(line_col).alias("line")
    )


def content_size_stats(logs: DataFrame) -> DataFrame:
    """Mean as a double, mean as sum div count, minimum and maximum.
    All four are NULL on empty input."""
    size = F.col("content_size")
    return logs.agg(
        F.avg(size).alias("avg_size"),
        F.expr("sum(content_size) div count(content_size)").alias("avg_size_int"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    )


def content_size_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of sizes (values present in the data;
    rank error about 1/accuracy), computed with a mergeable sketch."""
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return logs.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def _utc_day(logs: DataFrame) -> DataFrame:
    ts = request_time(F.col("date_time"))
    return logs.withColumn("day", format_instant(ts, "yyyy-MM-dd", "UTC")).where(
        F.col("day").isNotNull()
    )


def daily_status_counts(logs: DataFrame) -> DataFrame:
    return count_by_key(_utc_day(logs), ["day", "response_code"])


def daily_unique_clients(logs: DataFrame) -> DataFrame:
    return _utc_day(logs).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip_address").alias("clients"),
    )


def hourly_requests(logs: DataFrame) -> DataFrame:
    """Traffic per UTC hour: requests, bytes sent and distinct clients."""
    ts = request_time(F.col("date_time"))
    hourly = logs.withColumn("day", format_instant(ts, "yyyy-MM-dd", "UTC")).withColumn(
        "hour", F.hour(wall_clock(ts, "UTC"))
    )
    return hourly.where(F.col("day").isNotNull()).groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("content_size").alias("bytes"),
        F.count_distinct("ip_address").alias("clients"),
    )


def client_peaks(logs: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Requests of each client, the most within any ``span_seconds`` and when
    the earliest such span begins. Requests without a readable time are left out."""
    timed = logs.select("ip_address", F.unix_seconds(request_time(F.col("date_time"))).alias("second"))
    return peak_in_span(timed, "ip_address", "second", span_seconds).select(
        "ip_address",
        F.col("events").alias("requests"),
        "peak",
        F.timestamp_seconds("peak_second").alias("peak_start"),
    )


def endpoint_clients_approx(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and estimated distinct clients per endpoint, with a
    fixed-size sketch per endpoint instead of a distinct set."""
    return logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip_address", rsd).alias("clients_approx"),
    )


def heavy_endpoints_approx(logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Endpoints holding at least ``share`` of all valid requests.

    Counts come from a partial aggregation, so they are exact; the total
    is a scalar subquery summing those same counts, whose shuffle Spark
    reuses, so the logs are read once.
    """
    counts = logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n_approx"))
    total = counts.select(F.sum("n_approx")).scalar()
    return counts.where(F.col("n_approx") >= F.lit(share) * total)


def requests_by_country(logs: DataFrame, city_ends: DataFrame) -> DataFrame:
    """Requests and distinct clients per (country, province).

    Lines are first reduced to one row per client text, then looked up,
    then summed, so the lookup touches each address once.
    """
    per_client = logs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("requests"))
    enriched = enrich_geo(per_client, city_ends, ip_col="ip_address")
    return enriched.groupBy("country", "province").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients")
    )


_GROUPED_SQL = """
SELECT grouping_id() AS gid, response_code, ip_address, endpoint,
       count(1) AS n, sum(content_size) AS size_sum,
       min(content_size) AS size_min, max(content_size) AS size_max
FROM {logs}
GROUP BY GROUPING SETS ((), (response_code), (ip_address), (endpoint))
"""

_SECTIONS_SQL = """
SELECT 'line_count' AS section, CAST(NULL AS STRING) AS key, n,
       CAST(NULL AS DOUBLE) AS value FROM {g} WHERE gid = 7
UNION ALL SELECT 'avg_size', NULL, size_sum DIV n, size_sum / n FROM {g} WHERE gid = 7
UNION ALL SELECT 'min_size', NULL, size_min, NULL FROM {g} WHERE gid = 7
UNION ALL SELECT 'max_size', NULL, size_max, NULL FROM {g} WHERE gid = 7
UNION ALL SELECT 'status', CAST(response_code AS STRING), n, NULL FROM {g} WHERE gid = 3
UNION ALL SELECT 'frequent_client', ip_address, n, NULL FROM {g}
          WHERE gid = 5 AND (n > :threshold OR (:inclusive AND n = :threshold))
UNION ALL SELECT 'top_endpoint', endpoint, n, NULL FROM (
          SELECT endpoint, n FROM {g} WHERE gid = 6
          ORDER BY n DESC, endpoint DESC LIMIT :k)
"""


def access_log_report(
    logs: DataFrame, threshold: int = 20, k: int = 5, inclusive: bool = False
) -> DataFrame:
    """The whole report from one scan, as ``section, key, n, value`` rows:
    line count, size statistics (mean in ``value``, integer mean in
    ``n``), status counts, frequent clients and the top ``k`` endpoints.

    A single aggregation with grouping sets computes every section in one
    pass over the parsed lines. Its result (one row per status, client and
    endpoint) is checkpointed to the shared checkpoint folder, so the
    sections are cut from it without re-reading or re-parsing the logs.
    """
    spark = logs.sparkSession
    grouped = spark.sql(_GROUPED_SQL, logs=logs)
    ensure_checkpoint_dir(spark)
    grouped = grouped.checkpoint(eager=True)
    return spark.sql(
        _SECTIONS_SQL, args={"threshold": threshold, "k": k, "inclusive": inclusive}, g=grouped
    )


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def requests_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(read_lines(spark, data_dir, "access_log"))


def ingest_access_lines(lines: DataFrame, path: str) -> None:
    """Validate every line once and write one table partitioned by
    ``kind``: typed columns for valid lines (``kind=request``), the raw
    line for the rest (``kind=rejected``, the quarantine). Together the two
    partitions hold every input line."""
    line = F.col("line")
    tagged = lines.select("line", is_valid_access_line(line).alias("_ok"))
    ok = F.col("_ok")
    tagged.select(
        F.when(~ok, line).alias("line"),
        *[F.when(ok, access_field(line, name)).alias(name) for name, _, _ in ACCESS_FIELDS],
        F.when(ok, "request").otherwise("rejected").alias("kind"),
    ).write.mode("overwrite").partitionBy("kind").parquet(path)


def ingested_requests(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        .where(F.col("kind") == "request")
        .select(*[n for n, _, _ in ACCESS_FIELDS])
    )


def ingested_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("kind") == "rejected").select("line")


def access_log_ingest_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write typed requests and the quarantine in one pass and return the
    typed request table as read back."""
    path = out_path or scratch_path(spark, "access_requests")
    ingest_access_lines(read_lines(spark, data_dir, "access_log"), path)
    return ingested_requests(spark, path)


def access_rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_access_lines(read_lines(spark, data_dir, "access_log"))


def access_valid_line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_lines(spark, data_dir, "access_log")
    return count_rows(lines.where(is_valid_access_line(F.col("line"))))


def access_content_size_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_size_stats(requests_from(spark, data_dir))


def access_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_key(requests_from(spark, data_dir), "response_code")


def access_frequent_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_keys(requests_from(spark, data_dir), "ip_address", 20, inclusive=False)


def access_top_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_by_count(requests_from(spark, data_dir), "endpoint", 5)


def access_log_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log_report(requests_from(spark, data_dir), 20, 5)


def access_daily_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_status_counts(requests_from(spark, data_dir))


def access_daily_unique_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_unique_clients(requests_from(spark, data_dir))


def access_hourly_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_requests(requests_from(spark, data_dir))


def access_client_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_peaks(requests_from(spark, data_dir))


def access_endpoint_clients_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_clients_approx(requests_from(spark, data_dir))


def access_content_size_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_size_percentiles(requests_from(spark, data_dir))


def access_heavy_endpoints_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_endpoints_approx(requests_from(spark, data_dir))


def access_requests_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_by_country(
        requests_from(spark, data_dir), read_table(spark, data_dir, "ip_city_ends")
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB). DuckDB's classes are written out so they mean
# what the Java classes mean: \S is any character but space, tab, line
# feed, vertical tab, form feed and carriage return.
# --------------------------------------------------------------------------

_NS = r"[^ \t\n\x0B\f\r]"
_PATTERN_SQL = (
    "'^(" + _NS + "+) (-|" + _NS + "+) (-|" + _NS + r"+) \[([A-Za-z0-9_:/]+[ \t\n\x0B\f\r]"
    + r"[+\-][0-9]{4})\] " + '"(' + _NS + "+) (" + _NS + "+) (" + _NS + '+)" ([0-9]{3}) ([0-9]+)' + "'"
)

_REQUESTS_SQL = f"""
WITH p AS (
  SELECT regexp_extract(line, {_PATTERN_SQL}, {[n for n, _, _ in ACCESS_FIELDS]!r}) AS m
  FROM access_log WHERE regexp_matches(line, {_PATTERN_SQL})
), r AS (
  SELECT m.ip_address, m.client_ident, m.user_id, m.date_time, m.method, m.endpoint,
         m.protocol, m.response_code::INTEGER AS response_code,
         m.content_size::BIGINT AS content_size
  FROM p
)
"""

_DAYS_SQL = _REQUESTS_SQL + """, d AS (
  SELECT *, strftime(try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC', '%Y-%m-%d') AS day
  FROM r)
"""

ACCESS_LOG_INGEST_SQL = _REQUESTS_SQL + "SELECT * FROM r"
ACCESS_REJECTED_LINES_SQL = (
    f"SELECT line FROM access_log WHERE NOT regexp_matches(line, {_PATTERN_SQL})"
)
ACCESS_VALID_LINE_COUNT_SQL = _REQUESTS_SQL + "SELECT count(*) AS n FROM r"
ACCESS_CONTENT_SIZE_STATS_SQL = _REQUESTS_SQL + """
SELECT avg(content_size) AS avg_size, (sum(content_size) // count(content_size))::BIGINT AS avg_size_int,
       min(content_size) AS min_size, max(content_size) AS max_size FROM r
"""
ACCESS_STATUS_COUNTS_SQL = _REQUESTS_SQL + (
    "SELECT response_code, count(*) AS n FROM r GROUP BY response_code"
)
ACCESS_FREQUENT_CLIENTS_SQL = _REQUESTS_SQL + (
    "SELECT ip_address, count(*) AS n FROM r GROUP BY ip_address HAVING count(*) > 20"
)
ACCESS_TOP_ENDPOINTS_SQL = _REQUESTS_SQL + """
SELECT endpoint, count(*) AS n FROM r GROUP BY endpoint ORDER BY n DESC, endpoint DESC LIMIT 5
"""
ACCESS_DAILY_STATUS_COUNTS_SQL = _DAYS_SQL + """
SELECT day, response_code, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY 1, 2
"""
ACCESS_DAILY_UNIQUE_CLIENTS_SQL = _DAYS_SQL + """
SELECT day, count(*) AS requests, count(DISTINCT ip_address) AS clients
FROM d WHERE day IS NOT NULL GROUP BY 1
"""
ACCESS_REQUESTS_BY_COUNTRY_SQL = _REQUESTS_SQL + f"""
, c AS (SELECT ip_address, count(*) AS requests, {ipv4_long_sql('ip_address')} AS ip_long
        FROM r GROUP BY ip_address)
, {CITY_RANGES_CTE}
SELECT coalesce(g.country, 'unknown') AS country, coalesce(g.province, 'unknown') AS province,
       sum(c.requests)::BIGINT AS requests, count(*) AS clients
FROM c LEFT JOIN ranges g ON c.ip_long BETWEEN g.ip_start AND g.ip_end
GROUP BY 1, 2
"""
ACCESS_HOURLY_REQUESTS_SQL = _DAYS_SQL + """
, h AS (SELECT *, hour(try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC')::INTEGER AS hour FROM d)
SELECT day, hour, count(*) AS requests, sum(content_size)::BIGINT AS bytes,
       count(DISTINCT ip_address) AS clients
FROM h WHERE day IS NOT NULL GROUP BY 1, 2
"""

ACCESS_CLIENT_PEAKS_SQL = _REQUESTS_SQL + """
, t AS (SELECT ip_address, try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS t FROM r),
w AS (SELECT ip_address, t, count(*) OVER (PARTITION BY ip_address ORDER BY t
        RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS n FROM t WHERE t IS NOT NULL)
SELECT ip_address, count(*) AS requests, max(n) AS peak, arg_min(t, (-n, t)) AS peak_start FROM w GROUP BY ip_address
"""

ACCESS_LOG_REPORT_SQL = _REQUESTS_SQL + """
, g AS (SELECT count(*) AS n, sum(content_size) AS s, min(content_size) AS mn, max(content_size) AS mx FROM r)
SELECT 'line_count' AS section, NULL::VARCHAR AS key, n, NULL::DOUBLE AS value FROM g
UNION ALL SELECT 'avg_size', NULL, (s // n)::BIGINT, s / n FROM g
UNION ALL SELECT 'min_size', NULL, mn, NULL FROM g
UNION ALL SELECT 'max_size', NULL, mx, NULL FROM g
UNION ALL SELECT 'status', response_code::VARCHAR, count(*), NULL FROM r GROUP BY response_code
UNION ALL SELECT 'frequent_client', ip_address, count(*), NULL FROM r GROUP BY ip_address HAVING count(*) > 20
UNION ALL (SELECT 'top_endpoint', endpoint, count(*) AS n, NULL FROM r GROUP BY endpoint
           ORDER BY n DESC, endpoint DESC LIMIT 5)
"""
