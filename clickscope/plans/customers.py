"""Reports on purchases: customer value and the revenue of sales channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.ranking import score_by_rank
from clickscope.plans.spend import SPEND_CTE, spend_from
from clickscope.session import stored


def dated_purchases(spend: DataFrame) -> DataFrame:
    """Purchases with a real date and a readable amount; ``day`` is a date."""
    day = F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("day", "yyyy-MM-dd"))
    return spend.withColumn("day", day).where("day is not null and money is not null")


def customer_value(purchases: DataFrame, scores: int = 5) -> DataFrame:
    """Last purchase, number and sum of purchases of each name, and a score
    from 1 to ``scores`` for each by how many names have a lower value."""
    customers = stored(
        purchases.groupBy("name").agg(
            F.max("day").alias("last_day"), F.count("*").alias("purchases"), F.round(F.sum("money"), 2).alias("total")
        ),
        "customers",
    )
    scored = {"recency": "last_day", "frequency": "purchases", "monetary": "total"}
    return customers.select(
        "*", *[score_by_rank(customers, column, scores).alias(name) for name, column in scored.items()]
    )


def revenue_trend(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per channel and day, the revenue of the last seven
    days, and its change against the seven days before.

    Days without purchases count as 0. The change is NULL on the first 13 days
    of a channel, and where the earlier revenue is not above 0.
    """
    daily = purchases.groupBy("channel", "day").agg(F.count("*").alias("purchases"), F.sum("money").alias("revenue"))
    ends = daily.groupBy("channel").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = ends.select("channel", "first", F.explode(F.sequence("first", "last")).alias("day"))
    every_day = days.join(daily, ["channel", "day"], "left").fillna(0, ["purchases", "revenue"])
    by_day = Window.partitionBy("channel").orderBy("day")
    week: Column = F.round(F.sum("revenue").over(by_day.rowsBetween(-6, 0)), 2)
    weekly = every_day.withColumn("revenue_7d", week).withColumn("before", F.lag("revenue_7d", 7).over(by_day))
    known = (F.date_diff("day", "first") >= 13) & (F.col("before") > 0)
    return weekly.select(
        "channel",
        "day",
        "purchases",
        F.round("revenue", 2).alias("revenue"),
        "revenue_7d",
        F.when(known, F.col("revenue_7d") / F.col("before")).alias("change"),
    )


def customer_value_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value(dated_purchases(spend_from(spark, data_dir)))


def channel_revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_trend(dated_purchases(spend_from(spark, data_dir)).where("channel is not null"))


# Reference SQL (DuckDB)
_DATED_SQL = SPEND_CTE + """
, p AS (SELECT name, money, channel, try_strptime(day, '%Y-%m-%d')::DATE AS day FROM s
        WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND money IS NOT NULL)
"""

CUSTOMER_VALUE_SCORES_SQL = _DATED_SQL + """
, n AS (SELECT name, max(day) AS last_day, count(*) AS purchases, round(sum(money), 2) AS total
        FROM p WHERE day IS NOT NULL GROUP BY name)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER AS recency,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS frequency,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INTEGER AS monetary
FROM n
"""

CHANNEL_REVENUE_TREND_SQL = _DATED_SQL + """
, d AS (SELECT channel, day, count(*) AS purchases, sum(money) AS revenue FROM p
        WHERE channel IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
e AS (SELECT channel, min(day) AS first, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
      FROM d GROUP BY channel),
v AS (SELECT channel, first, day, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0.0) AS revenue
      FROM e LEFT JOIN d USING (channel, day)),
w AS (SELECT *, round(sum(revenue) OVER (PARTITION BY channel ORDER BY day ROWS 6 PRECEDING), 2) AS revenue_7d FROM v),
b AS (SELECT *, lag(revenue_7d, 7) OVER (PARTITION BY channel ORDER BY day) AS before FROM w)
SELECT channel, day, purchases, round(revenue, 2) AS revenue, revenue_7d,
       CASE WHEN day - first >= 13 AND before > 0 THEN revenue_7d / before END AS change
FROM b
"""
