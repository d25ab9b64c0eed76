"""What clicks tell about users: the device they used, and items to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.ranking import rank_top_n
from clickscope.operators.spreading import spread_join
from clickscope.operators.timeline import last_before
from clickscope.plans.topics import (
    CLICKS_CTE,
    CLICK_EVENTS_EXTRACT_SQL,
    clicks_from,
    parse_click_events,
    parse_click_lines,
    unique_records,
)
from clickscope.session import stored
from clickscope.sources.files import read_table


def devices_at_clicks(clicks: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each click with the operating system its user was last seen on.

    ``clicks`` has partition, offset, user, item, category and timestamp;
    ``sightings`` has uid, os_type, timestamp, partition and offset. Of several
    sightings at one time the highest partition, then offset, counts.
    """
    known = sightings.where("uid is not null and os_type is not null").withColumnRenamed("uid", "user")
    found = last_before(clicks, known, "user", "timestamp", ["partition", "offset", "os_type"])
    return found.select(
        "partition", "offset", "user", "item", "category", "last.os_type", F.col("last.timestamp").alias("seen_at")
    )


def item_likeness(clicked: DataFrame) -> DataFrame:
    """How alike two items are, from distinct (user, item) rows: users who
    clicked both, over the root of the product of those who clicked each.
    Returns item, other, likeness, in both directions."""
    users = clicked.groupBy("item").agg(F.count("*").alias("users"))
    pairs = spread_join(clicked, clicked.withColumnRenamed("item", "other"), "user", "item", per_task=1000)
    both = pairs.where("item != other").groupBy("item", "other").agg(F.count("*").alias("both"))
    of_other = users.select(F.col("item").alias("other"), F.col("users").alias("other_users"))
    likeness = F.col("both") / F.sqrt(F.col("users").cast("double") * F.col("other_users"))
    return both.join(users, "item").join(of_other, "other").select("item", "other", likeness.alias("likeness"))


def recommend_items(clicks: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` items for each user that they haven't clicked yet, by summed
    likeness to those they clicked; ties by item.

    This is the product of the user-item matrix with the likeness of items.
    Both are sparse tables, and a very active user or popular item is dealt
    over many tasks in the joins.
    """
    clicked = stored(clicks.select("user", "item").distinct(), "clicked-items")
    likeness = stored(item_likeness(clicked), "item-likeness")
    scores = (
        spread_join(clicked, likeness, "item", "user")
        .groupBy("user", F.col("other").alias("item"))
        .agg(F.round(F.sum("likeness"), 6).alias("score"))
    )
    new = scores.where("score > 0").join(clicked, ["user", "item"], "left_anti")
    return rank_top_n(new, "user", [F.desc("score"), "item"], k).select("user", "rank", "item", "score")


def click_device_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "topic_records")
    clicks = parse_click_lines(unique_records(records, "user-clicks", ["timestamp"]), also=["timestamp"])
    return devices_at_clicks(
        clicks, parse_click_events(unique_records(records, "click-events", ["timestamp"]), also=["timestamp"])
    )


def item_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_items(clicks_from(spark, data_dir))


# Reference SQL (DuckDB)
CLICK_DEVICE_LOOKUP_SQL = CLICKS_CTE + f"""
, e AS ({CLICK_EVENTS_EXTRACT_SQL}),
t AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_records),
s AS (SELECT e.*, t.timestamp AS seen_at FROM e JOIN t USING (partition, "offset")
      WHERE t.topic = 'click-events' AND uid IS NOT NULL AND os_type IS NOT NULL)
SELECT c.partition, c."offset", c."user", c.item, c.category,
       max_by(s.os_type, (s.seen_at, s.partition, s."offset")) AS os_type, max(s.seen_at) AS seen_at
FROM c JOIN t ON t.topic = 'user-clicks' AND t.partition = c.partition AND t."offset" = c."offset"
LEFT JOIN s ON s.uid = c."user" AND s.seen_at <= t.timestamp
GROUP BY ALL
"""

ITEM_RECOMMENDATIONS_SQL = CLICKS_CTE + """
, u AS (SELECT DISTINCT "user", item FROM c),
n AS (SELECT item, count(*) AS n FROM u GROUP BY item),
p AS (SELECT a.item, b.item AS other, count(*) AS shared FROM u a JOIN u b USING ("user") WHERE a.item <> b.item GROUP BY ALL),
l AS (SELECT p.item, p.other, shared / sqrt(x.n * y.n) AS likeness FROM p JOIN n x ON x.item = p.item JOIN n y ON y.item = p.other),
s AS (SELECT u."user", l.other AS item, round(sum(likeness), 6) AS score FROM u JOIN l USING (item) GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, item)::INTEGER AS rank
      FROM s ANTI JOIN u USING ("user", item) WHERE score > 0)
SELECT "user", rank, item, score FROM k WHERE rank <= 5
"""
