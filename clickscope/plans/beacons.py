"""Tracking beacons: parse, quarantine, label, enrich and load.

Scale notes: parsing is a per-row projection of native expressions.
Geography is looked up once per distinct address text (client or server
address), then joined back by text. The address side is derived from the
events, so its size is known only at run time: adaptive execution measures
it after its shuffle and broadcasts it when it is small; otherwise the join
stays a shuffle join whose hot addresses adaptive execution splits. Monthly users and daily
users are distinct aggregations keyed by (period, user), which Spark
pre-aggregates before the shuffle, so the test account holding a tenth of
all lines shrinks to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.beacon import (
    NULL_LABEL,
    SEPARATOR,
    logging_address,
    strict_reject_reason,
    with_lenient_params,
    with_strict_params,
)
from clickscope.functions.dates import format_instant, seconds_text_to_millis
from clickscope.functions.delimited import java_trim
from clickscope.operators.relational import pin_column
from clickscope.plans import geo
from clickscope.sinks.files import write_partitioned
from clickscope.session import scratch_path, stored
from clickscope.sources.files import read_lines, read_table

# Declared event kinds: parameter value, id and name.
EVENT_KINDS = [
    ("e_la", 1, "launch event"),
    ("e_st", 2, "start app event"),
    ("e_pvi", 3, "page view event"),
    ("e_re", 4, "register on app event"),
]

# Promoted event-table columns and the beacon parameter each one holds.
EVENT_COLUMNS = [
    ("ip", "ip"),
    ("s_time", "s_time"),
    ("en", "en"),
    ("ver", "clientVersion"),
    ("uuid", "uuid"),
    ("user_id", "userId"),
    ("u_sd", "sessionId"),
    ("p_url", "url"),
    ("app_id", "appId"),
    ("ch", "clientChannel"),
]


def kind_id(en: Column) -> Column:
    pairs = [x for code, kid, _ in EVENT_KINDS for x in (F.lit(code), F.lit(kid))]
    return F.try_element_at(F.create_map(*pairs), en)


def kind_name(en: Column) -> Column:
    pairs = [x for code, _, name in EVENT_KINDS for x in (F.lit(code), F.lit(name))]
    return F.try_element_at(F.create_map(*pairs), en)


def param(name: str) -> Column:
    return F.try_element_at(F.col("params"), F.lit(name))


def utc_day_of_millis(ms: Column) -> Column:
    return format_instant(F.timestamp_millis(ms), "yyyy-MM-dd", "UTC")


def parsed_strict(lines: DataFrame) -> DataFrame:
    """``line, params``; the map is pinned so it is built once per line
    however many of its fields later steps read."""
    return pin_column(with_strict_params(lines.select("line")), "params")


def parsed_lenient(lines: DataFrame, null_label: str = NULL_LABEL) -> DataFrame:
    return pin_column(with_lenient_params(lines.select("line"), null_label=null_label), "params")


def rejected_strict(lines: DataFrame) -> DataFrame:
    """Lines the strict dialect cannot use, unchanged, with the reason."""
    reason = strict_reject_reason(F.col("line"))
    return lines.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def server_times(lines: DataFrame) -> DataFrame:
    """Distinct server-time texts with milliseconds and UTC timestamps."""
    fields = F.split(F.col("line"), "\\^A", -1)
    texts = lines.where(F.size(fields) >= 2).select(
        java_trim(F.get(fields, 1)).alias("time_text")
    ).distinct()
    ms = seconds_text_to_millis(F.col("time_text"))
    return texts.select(
        "time_text", ms.alias("epoch_ms"), F.timestamp_millis(ms).alias("ts")
    )


def users_with_id(parsed: DataFrame) -> DataFrame:
    """Events whose map has ``userId`` (any value, even blank)."""
    return parsed.where(F.map_contains_key("params", "userId")).select(
        "line",
        param("userId").alias("user_id"),
        param("s_time").try_cast("bigint").alias("s_time"),
    )


def event_kinds(parsed: DataFrame) -> DataFrame:
    en = param("en")
    return (
        parsed.where(en.isNotNull())
        .groupBy(en.alias("en"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("en", kind_id(F.col("en")).alias("kind_id"),
                kind_name(F.col("en")).alias("kind_name"), "n")
    )


def event_table(parsed: DataFrame) -> DataFrame:
    """Promote declared parameters to columns and keep the rest in
    ``extra``; ``day`` is the UTC date of ``s_time``."""
    promoted = {key for _, key in EVENT_COLUMNS}
    cols = []
    for out, key in EVENT_COLUMNS:
        value = param(key)
        cols.append((value.try_cast("bigint") if out == "s_time" else value).alias(out))
    extra = F.map_filter("params", lambda k, _: ~k.isin(*promoted))
    s_time = param("s_time").try_cast("bigint")
    return parsed.where(F.size("params") > 0).select(
        *cols, extra.alias("extra"), utc_day_of_millis(s_time).alias("day")
    )


def daily_events_by_kind(parsed: DataFrame) -> DataFrame:
    s_time = param("s_time").try_cast("bigint")
    return (
        parsed.where(s_time.isNotNull())
        .groupBy(utc_day_of_millis(s_time).alias("day"), param("en").alias("en"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("day", "en", kind_name(F.col("en")).alias("kind_name"), "n")
    )


def monthly_active_users(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct (yyyyMM in ``tz``, userId) pairs: a list, not a count."""
    s_time = param("s_time").try_cast("bigint")
    kept = parsed.where(F.map_contains_key("params", "userId") & s_time.isNotNull())
    return kept.select(
        format_instant(F.timestamp_millis(s_time), "yyyyMM", tz).alias("month"),
        param("userId").alias("user_id"),
    ).distinct()


def client_addresses(parsed: DataFrame) -> DataFrame:
    """Distinct ``clientIp`` texts of parsed events."""
    return parsed.select(param("clientIp").alias("ip")).where(F.col("ip").isNotNull()).distinct()


def daily_uv_by_province(parsed: DataFrame, city_ends: DataFrame) -> DataFrame:
    """Events and distinct users per (UTC day, country, province) of the
    client address. Events are reduced to (day, address, user) counts before
    their addresses are looked up."""
    s_time = param("s_time").try_cast("bigint")
    kept = parsed.where(s_time.isNotNull() & F.map_contains_key("params", "userId"))
    per_key = kept.groupBy(
        utc_day_of_millis(s_time).alias("day"),
        param("clientIp").alias("ip"),
        param("userId").alias("user_id"),
    ).agg(F.count(F.lit(1)).alias("events"))
    located = geo.enrich_geo(per_key, city_ends)
    return located.groupBy("day", "country", "province").agg(
        F.sum("events").alias("events"), F.count_distinct("user_id").alias("users")
    )


def add_geography(
    parsed: DataFrame, city_ends: DataFrame, unknown: str = geo.UNKNOWN, addresses: DataFrame | None = None
) -> DataFrame:
    """Add ``country``, ``province`` and ``city`` entries to each map from
    the address in its ``ip`` entry.

    ``addresses``, if given, has every such address once, as ``ip``. These are
    then looked up in place of the events and saved as a table, so Spark knows
    how few they are and can join them without moving the events.
    """
    events = parsed.withColumn("_ip", param("ip"))
    if addresses is None:
        located = geo.enrich_geo(events, city_ends, "_ip", unknown)
    else:
        places = stored(geo.enrich_geo(addresses, city_ends, "ip", unknown), "address-places")
        located = events.join(places, events["_ip"].eqNullSafe(places["ip"]), "left")
    places = F.create_map(*[x for name in ("country", "province", "city") for x in (F.lit(name), F.col(name))])
    rest = F.map_filter("params", lambda k, _: ~k.isin("country", "province", "city"))
    return located.select("line", F.map_concat(rest, places).alias("params"))


ETL_SCHEMA = "params map<string,string>, day string"


def beacon_etl(lines: DataFrame, city_ends: DataFrame, path: str) -> None:
    """Lenient parse, geography, UTC day; written partitioned by day.
    Rerunning a day replaces that day only."""
    parsed = parsed_lenient(lines).where(F.size("params") > 0)
    addresses = lines.where(F.contains("line", F.lit(SEPARATOR))).select(logging_address(F.col("line")).alias("ip"))
    events = add_geography(parsed, city_ends, addresses=addresses.distinct())
    s_time = param("s_time").try_cast("bigint")
    out = events.select("params", utc_day_of_millis(s_time).alias("day"))
    write_partitioned(out, path, ["day"])


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "beacon_log")


def strict_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_strict(_lines(spark, data_dir))


def lenient_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_lenient(_lines(spark, data_dir))


def beacon_parse_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_from(spark, data_dir)


def beacon_parse_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient_from(spark, data_dir)


def beacon_rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_strict(_lines(spark, data_dir))


def beacon_server_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_times(_lines(spark, data_dir))


def beacon_users_with_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_with_id(lenient_from(spark, data_dir))


def beacon_event_kinds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_kinds(strict_from(spark, data_dir))


def beacon_event_table_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write the event table partitioned by day; return it as read back."""
    path = out_path or scratch_path(spark, "beacon_events")
    table = event_table(strict_from(spark, data_dir))
    write_partitioned(table, path, ["day"])
    return spark.read.schema(table.schema).parquet(path)


def beacon_daily_events_by_kind_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_events_by_kind(strict_from(spark, data_dir))


def monthly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_users(lenient_from(spark, data_dir), "UTC")


def beacon_daily_uv_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_uv_by_province(
        strict_from(spark, data_dir), read_table(spark, data_dir, "ip_city_ends")
    )


def ipv4_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.normalize_ipv4(client_addresses(strict_from(spark, data_dir)))


def ip_city_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    addresses = client_addresses(strict_from(spark, data_dir))
    return geo.lookup_city(addresses, read_table(spark, data_dir, "ip_city_ends")).select(
        "ip", "ip_long", *geo.CITY_ATTRS
    )


def ip_district_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    addresses = client_addresses(strict_from(spark, data_dir))
    return geo.lookup_district(addresses, read_table(spark, data_dir, "ip_districts")).select(
        "ip", "ip_long", *geo.DISTRICT_ATTRS
    )


def enrich_geo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    addresses = client_addresses(strict_from(spark, data_dir))
    return geo.enrich_geo(addresses, read_table(spark, data_dir, "ip_city_ends"))


def beacon_etl_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    path = out_path or scratch_path(spark, "beacon_etl")
    beacon_etl(_lines(spark, data_dir), read_table(spark, data_dir, "ip_city_ends"), path)
    return spark.read.schema(ETL_SCHEMA).parquet(path)



# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

# Characters a classic trim removes: U+0001 to U+0020.
_TRIM_CHARS_SQL = " || ".join(f"chr({i})" for i in range(1, 33))

BEACON_SERVER_TIME_SQL = f"""
WITH p AS (SELECT string_split(line, '^A') AS f FROM beacon_log),
t AS (SELECT DISTINCT trim(f[2], {_TRIM_CHARS_SQL}) AS time_text FROM p WHERE len(f) >= 2),
m AS (
  SELECT time_text,
         CASE WHEN regexp_full_match(time_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN trunc(time_text::DECIMAL(38, 18) * 1000)::BIGINT END AS epoch_ms
  FROM t
)
SELECT time_text, epoch_ms, epoch_ms(epoch_ms) AS ts FROM m
"""

# Java whitespace: ASCII controls 9-13 and 28-31, space, and the Unicode
# space separators except the no-break ones.
_BLANK_SQL = (
    "'[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}"
    "\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]*'"
)

BEACON_REJECTED_LINES_SQL = f"""
WITH t AS (
  SELECT line, regexp_full_match(line, {_BLANK_SQL}) AS blank,
         string_split(regexp_replace(trim(line, {_TRIM_CHARS_SQL}), '(\\^A)+$', ''), '^A') AS f
  FROM beacon_log
), r AS (
  SELECT line, CASE WHEN blank THEN 'blank'
                    WHEN len(f) <> 3 THEN 'fields'
                    WHEN strpos(f[3], '?') = 0 THEN 'no_query' END AS reason
  FROM t
)
SELECT line, reason FROM r WHERE reason IS NOT NULL
"""

# Distinct clientIp values of the strict dialect: usable lines only; the
# last clientIp piece whose value decodes (no '%' without two hex digits,
# '+' as space) and is not blank wins.
_CLIENT_IPS_SQL = f"""
WITH t AS (
  SELECT regexp_full_match(line, {_BLANK_SQL}) AS blank,
         string_split(regexp_replace(trim(line, {_TRIM_CHARS_SQL}), '(\\^A)+$', ''), '^A') AS f
  FROM beacon_log
), u AS (SELECT f FROM t WHERE NOT blank AND len(f) = 3 AND strpos(f[3], '?') > 0),
c AS (
  SELECT list_filter(
           list_transform(
             list_filter(string_split(substr(f[3], strpos(f[3], '?') + 1), '&'),
                         lambda x: starts_with(x, 'clientIp=')),
             lambda x: CASE WHEN NOT regexp_matches(substr(x, 10),
                                '%([^0-9a-fA-F]|[0-9a-fA-F][^0-9a-fA-F]|[0-9a-fA-F]?$)')
                       THEN try(url_decode(replace(substr(x, 10), '+', ' '))) END),
           lambda v: v IS NOT NULL AND NOT regexp_full_match(v, {_BLANK_SQL})) AS vals
  FROM u
), a AS (SELECT DISTINCT vals[-1] AS ip FROM c WHERE len(vals) > 0)
, n AS (SELECT ip, {geo.ipv4_valid_sql('ip')} AS is_valid, {geo.ipv4_long_sql('ip')} AS ip_long FROM a)
, {geo.CITY_RANGES_CTE}
"""

IPV4_NORMALIZE_SQL = _CLIENT_IPS_SQL + "SELECT ip, is_valid, ip_long FROM n"
IP_CITY_LOOKUP_SQL = _CLIENT_IPS_SQL + """
SELECT n.ip, n.ip_long, g.country, g.province, g.city
FROM n JOIN ranges g ON n.ip_long BETWEEN g.ip_start AND g.ip_end WHERE n.is_valid
"""
IP_DISTRICT_LOOKUP_SQL = _CLIENT_IPS_SQL + """
SELECT n.ip, n.ip_long, d.country, d.province, d.city, d.district, d.isp
FROM n LEFT JOIN ip_districts d ON n.ip_long BETWEEN d.ip_start AND d.ip_end WHERE n.is_valid
"""
ENRICH_GEO_SQL = _CLIENT_IPS_SQL + """
SELECT n.ip,
       coalesce(g.country, 'unknown') AS country, coalesce(g.province, 'unknown') AS province,
       CASE WHEN g.ip_end IS NULL THEN 'unknown' ELSE coalesce(nullif(g.city, ''), 'unknown') END AS city
FROM n LEFT JOIN ranges g ON n.ip_long BETWEEN g.ip_start AND g.ip_end
"""


def _strict_param_sql(name: str) -> str:
    """Last decodable, non-blank value of query parameter ``name`` (strict
    dialect), as a DuckDB expression over the request field ``f[3]``."""
    prefix = f"{name}="
    return f"""list_filter(
      list_transform(
        list_filter(string_split(substr(f[3], strpos(f[3], '?') + 1), '&'),
                    lambda x: starts_with(x, '{prefix}')),
        lambda x: CASE WHEN NOT regexp_matches(substr(x, {len(prefix) + 1}),
                         '%([^0-9a-fA-F]|[0-9a-fA-F][^0-9a-fA-F]|[0-9a-fA-F]?$)')
                  THEN try(url_decode(replace(substr(x, {len(prefix) + 1}), '+', ' '))) END),
      lambda v: v IS NOT NULL AND NOT regexp_full_match(v, {_BLANK_SQL}))[-1]"""


_SERVER_MS_SQL = f"""CASE WHEN regexp_full_match(trim(f[2], {_TRIM_CHARS_SQL}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  THEN trunc(trim(f[2], {_TRIM_CHARS_SQL})::DECIMAL(38, 18) * 1000)::BIGINT::VARCHAR END"""

_STRICT_EVENTS_SQL = f"""
WITH t AS (
  SELECT regexp_full_match(line, {_BLANK_SQL}) AS blank,
         string_split(regexp_replace(trim(line, {_TRIM_CHARS_SQL}), '(\\^A)+$', ''), '^A') AS f
  FROM beacon_log
), u AS (SELECT f FROM t WHERE NOT blank AND len(f) = 3 AND strpos(f[3], '?') > 0),
s AS (
  SELECT {_strict_param_sql('en')} AS en,
         TRY_CAST(coalesce({_strict_param_sql('s_time')}, {_SERVER_MS_SQL}) AS BIGINT) AS s_time,
         {_strict_param_sql('userId')} AS user_id,
         {_strict_param_sql('clientIp')} AS client_ip
  FROM u
)
"""

_KIND_NAME_SQL = "CASE en " + " ".join(f"WHEN '{code}' THEN '{name}'" for code, _, name in EVENT_KINDS) + " END"
_KIND_ID_SQL = "CASE en " + " ".join(f"WHEN '{code}' THEN {kid}" for code, kid, _ in EVENT_KINDS) + " END"

BEACON_EVENT_KINDS_SQL = _STRICT_EVENTS_SQL + f"""
SELECT en, {_KIND_ID_SQL} AS kind_id, {_KIND_NAME_SQL} AS kind_name, count(*) AS n
FROM s WHERE en IS NOT NULL GROUP BY en
"""
BEACON_DAILY_EVENTS_BY_KIND_SQL = _STRICT_EVENTS_SQL + f"""
SELECT strftime(epoch_ms(s_time), '%Y-%m-%d') AS day, en, {_KIND_NAME_SQL} AS kind_name, count(*) AS n
FROM s WHERE s_time IS NOT NULL GROUP BY 1, 2
"""

BEACON_DAILY_UV_BY_PROVINCE_SQL = _STRICT_EVENTS_SQL + f"""
, a AS (SELECT DISTINCT client_ip AS ip FROM s WHERE client_ip IS NOT NULL)
, n AS (SELECT ip, {geo.ipv4_long_sql('ip')} AS ip_long FROM a)
, {geo.CITY_RANGES_CTE}
, g AS (SELECT n.ip, r.country, r.province FROM n LEFT JOIN ranges r ON n.ip_long BETWEEN r.ip_start AND r.ip_end)
SELECT strftime(epoch_ms(s.s_time), '%Y-%m-%d') AS day,
       coalesce(g.country, 'unknown') AS country, coalesce(g.province, 'unknown') AS province,
       count(*) AS events, count(DISTINCT s.user_id) AS users
FROM s LEFT JOIN g ON s.client_ip = g.ip
WHERE s.s_time IS NOT NULL AND s.user_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def _lenient_param_sql(name: str) -> str:
    """Last value of query parameter ``name`` in the lenient dialect (stray
    '%' kept literally, '+' as space, 'null' relabelled), NULL when absent.
    The stray-'%' repair runs three times because DuckDB's patterns cannot
    look ahead without consuming."""
    prefix = f"{name}="
    raw = f"substr(x, {len(prefix) + 1})"
    stray = "'%([^0-9a-fA-F]|[0-9a-fA-F][^0-9a-fA-F]|[0-9a-fA-F]?$)'"
    for _ in range(3):
        raw = f"regexp_replace({raw}, {stray}, '%25\\1', 'g')"
    value = f"try(url_decode(replace({raw}, '+', ' ')))"
    return f"""list_transform(
      list_filter(string_split(substr(f[3], strpos(f[3], '?') + 1), '&'),
                  lambda x: starts_with(x, '{prefix}')),
      lambda x: CASE WHEN {value} = 'null' THEN '{NULL_LABEL}' ELSE {value} END)"""


_LENIENT_USERS_SQL = f"""
WITH t AS (
  SELECT line, string_split(regexp_replace(line, '(\\^A)+$', ''), '^A') AS f FROM beacon_log
), u AS (SELECT line, f FROM t WHERE len(f) >= 3 AND strpos(f[3], '?') > 0),
s AS (
  SELECT line, {_lenient_param_sql('userId')} AS ids,
         TRY_CAST({_SERVER_MS_SQL} AS BIGINT) AS s_time
  FROM u
)
"""

BEACON_USERS_WITH_ID_SQL = _LENIENT_USERS_SQL + """
SELECT line, ids[-1] AS user_id, s_time FROM s WHERE len(ids) > 0
"""
MONTHLY_ACTIVE_USERS_SQL = _LENIENT_USERS_SQL + """
SELECT DISTINCT strftime(epoch_ms(s_time), '%Y%m') AS month, ids[-1] AS user_id
FROM s WHERE len(ids) > 0 AND s_time IS NOT NULL
"""
