"""How visitors use the site over time: visits, return on later days, and which
visitor ids are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.delimited import split_fields
from clickscope.operators.graphs import connected_groups
from clickscope.plans.tracking import visits_from
from clickscope.session import stored
from clickscope.sources.files import read_lines


def page_views(lines: DataFrame) -> DataFrame:
    """Tracking lines with a readable time as ``guid, time, url``."""
    fields = split_fields(F.col("line"), "\t")
    time = F.try_to_timestamp(F.substring(F.get("f", 17), 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    views = lines.select(fields.alias("f")).select(
        F.get("f", 5).alias("guid"), time.alias("time"), F.get("f", 1).alias("url")
    )
    return views.where(F.col("time").isNotNull())


def _joined_up(parts: DataFrame, within: list[str], gap_seconds: int) -> DataFrame:
    """Merge parts of visits (guid, first, last, views) that follow each other
    by at most the gap, separately for each value of ``within``."""
    in_order = Window.partitionBy(*within).orderBy("first")
    before = F.max("last.time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.col("first.time").cast("double") - before.cast("double")
    starts = F.when(pause <= gap_seconds, 0).otherwise(1)
    return (
        parts.withColumn("starts", starts)
        .withColumn("visit", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*within, "visit")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"))
        .drop("visit")
    )


def visit_sessions(views: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each guid: a view more than the gap after the one before
    starts a new one. Views at the same time are ordered by url.

    Visits are built within each hour first and then joined across hours, so a
    visitor with a large share of all views (a probe) is spread over many
    tasks and leaves only a few rows per hour for the second step.
    """
    view = F.struct("time", "url")
    same_time = views.groupBy("guid", "time").agg(
        F.min(view).alias("first"), F.max(view).alias("last"), F.count("*").alias("views")
    )
    hourly = _joined_up(same_time.withColumn("hour", F.date_trunc("hour", "time")), ["guid", "hour"], gap_seconds)
    return _joined_up(hourly, ["guid"], gap_seconds).select(
        "guid",
        F.col("first.time").alias("visit_start"),
        F.col("last.time").alias("visit_end"),
        "views",
        F.col("first.url").alias("entry_url"),
        F.col("last.url").alias("exit_url"),
    )


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Of the visitors first seen on a day, how many are seen again so many
    days later. ``visits`` has the columns day and guid."""
    day = F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("day", "yyyy-MM-dd"))
    seen = visits.select("guid", day.alias("day")).where(F.col("day").isNotNull()).distinct()
    first_day = F.min("day").over(Window.partitionBy("guid"))
    counts = (
        seen.select(first_day.alias("first_day"), "day")
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
        .agg(F.count("*").alias("visitors"))
    )
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))  # all of them are seen on day 0
    return counts.withColumn("share", F.col("visitors") / everyone)


def visitor_accounts(lines: DataFrame) -> DataFrame:
    """Distinct ``guid, account`` of tracking lines with a guid; account is NULL
    for a visitor who wasn't logged in."""
    fields = lines.select(split_fields(F.col("line"), "\t").alias("f")).where(F.size("f") >= 18)
    account = F.get("f", 18)
    used = fields.select(F.get("f", 5).alias("guid"), F.when(account != "", account).alias("account"))
    return used.where("guid != ''").distinct()


def visitor_identities(used: DataFrame) -> DataFrame:
    """Visitor ids that are one person because they used the same account, or
    are joined by a chain of such links. ``used`` has distinct guid, account.

    An account links each of its visitor ids to the smallest of them, so one
    shared by very many ids adds one link for each, not one for each pair.
    """
    logged_in = used.where("account is not null")
    accounts = stored(logged_in.groupBy("account").agg(F.min("guid").alias("first_guid")), "accounts")
    groups = stored(connected_groups(logged_in.join(accounts, "account").select("guid", "first_guid")), "identities")

    def person(rows: DataFrame, guid: str) -> DataFrame:
        found = rows.join(groups.withColumnRenamed("id", guid), guid, "left")
        return found.withColumn("person_id", F.coalesce("group", guid)).drop("group")

    guids = person(used.select("guid").distinct(), "guid")
    n_guids = guids.groupBy("person_id").agg(F.count("*").alias("guids"))
    n_accounts = person(accounts, "first_guid").groupBy("person_id").agg(F.count("*").alias("accounts"))
    return guids.join(n_guids, "person_id").join(n_accounts, "person_id", "left").select(
        "guid", "person_id", "guids", F.coalesce("accounts", F.lit(0)).alias("accounts")
    )


def visit_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_sessions(page_views(read_lines(spark, data_dir, "track_log")))


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention(visits_from(spark, data_dir))


def visitor_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_identities(stored(visitor_accounts(read_lines(spark, data_dir, "track_log")), "visitor-accounts"))


# Reference SQL (DuckDB)
VISIT_SESSIONS_SQL = """
WITH f AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM track_log),
v AS (SELECT f[6] AS guid, try_strptime(substr(f[18], 1, 19), '%Y-%m-%d %H:%M:%S') AS t, f[2] AS url
      FROM f WHERE len(f) >= 18),
g AS (SELECT *, coalesce(t - lag(t) OVER w <= INTERVAL 30 MINUTE, false) AS goes_on
      FROM v WHERE t IS NOT NULL WINDOW w AS (PARTITION BY guid ORDER BY t, url)),
s AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER
        (PARTITION BY guid ORDER BY t, url, goes_on ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT guid, min(t) AS visit_start, max(t) AS visit_end, count(*) AS views,
       first(url ORDER BY t, url) AS entry_url, last(url ORDER BY t, url) AS exit_url
FROM s GROUP BY guid, visit
"""

VISITOR_RETENTION_SQL = """
WITH f AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM track_log),
d AS (SELECT DISTINCT f[6] AS guid, try_strptime(substr(f[18], 1, 10), '%Y-%m-%d')::DATE AS day
      FROM f WHERE len(f) >= 18 AND length(f[18]) >= 10),
n AS (SELECT guid, day, min(day) OVER (PARTITION BY guid) AS first_day FROM d WHERE day IS NOT NULL)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS visitors,
       count(*) / max(count(*)) OVER (PARTITION BY first_day) AS share
FROM n GROUP BY first_day, days_later
"""

VISITOR_IDENTITIES_SQL = """
WITH RECURSIVE f AS (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM track_log),
u AS (SELECT DISTINCT f[6] AS guid, nullif(f[19], '') AS account FROM f WHERE len(f) >= 18 AND f[6] <> ''),
l AS (SELECT DISTINCT a.guid, b.guid AS other FROM u a JOIN u b USING (account)),
r AS (SELECT guid, guid AS other FROM u UNION SELECT r.guid, l.other FROM r JOIN l ON l.guid = r.other),
p AS (SELECT guid, min(other) AS person_id, count(*) AS guids FROM r GROUP BY guid),
n AS (SELECT person_id, count(DISTINCT account) AS accounts FROM p JOIN u USING (guid) GROUP BY person_id)
SELECT guid, person_id, guids, accounts FROM p JOIN n USING (person_id)
"""
