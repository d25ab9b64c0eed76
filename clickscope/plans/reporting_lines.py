"""Levels, heads and sizes of a hierarchy given by each member's parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import stored
from clickscope.sources.files import read_table


def hierarchy(members: DataFrame, member: str, parent: str) -> DataFrame:
    """Each member's level below the top, the head of its line and the number
    of members below it: ``member``, level, head, below.

    A member without a parent in the table is a head, at level 0. Where a line
    runs in a circle, all three are NULL for those in it and below it. Repeated
    members count once, with their smallest parent.

    Every round doubles the distance looked at: a member points to the one
    2^k levels up, whose own pointer leads as far again. Lines of any depth
    take a logarithmic number of rounds, and a pointer that is still set when
    the distance exceeds the number of members is in or below a circle.
    """
    ids = members.groupBy(F.col(member).alias("id")).agg(F.min(parent).alias("up")).where("id is not null")
    known = ids.select(F.col("id").alias("up"), F.lit(True).alias("known"))
    state = ids.join(known, "up", "left").select(
        "id",
        F.when(F.col("known"), F.col("up")).alias("up"),
        F.col("id").alias("head"),
        F.lit(0).alias("level"),
        F.lit(1).cast("long").alias("size"),
    )
    state, distance = stored(state, "hierarchy"), 1
    total = state.count()
    while distance <= total and not state.where("up is not null").isEmpty():
        above = state.select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("head").alias("next_head"), F.col("level").alias("next_level")
        )
        # Members up to twice as far below are those just as far below the ones at this distance.
        further = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("further"))
        ended = F.col("up").isNull()
        state = stored(
            state.join(above, "up", "left").join(further, "id", "left").select(
                "id",
                F.col("next").alias("up"),
                F.when(ended, F.col("head")).otherwise(F.col("next_head")).alias("head"),
                F.when(ended, F.col("level")).otherwise(F.col("next_level") + distance).alias("level"),
                (F.col("size") + F.coalesce("further", F.lit(0))).alias("size"),
            ),
            "hierarchy",
        )
        distance *= 2
    ends = F.col("up").isNull()
    return state.select(
        F.col("id").alias(member),
        F.when(ends, F.col("level")).alias("level"),
        F.when(ends, F.col("head")).alias("head"),
        F.when(ends, F.col("size") - 1).alias("below"),
    )


def staff_reporting_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = read_table(spark, data_dir, "staff")
    lines = staff.select("eid").join(hierarchy(staff, "eid", "mgr"), "eid", "left")
    return lines.select("eid", "level", F.col("head").alias("head_eid"), F.col("below").alias("reports"))


# Reference SQL (DuckDB)
STAFF_REPORTING_LINES_SQL = """
WITH RECURSIVE m AS (SELECT s.eid, b.eid AS mgr FROM staff s LEFT JOIN staff b ON s.mgr = b.eid),
t AS (SELECT eid, 0 AS level, eid AS head_eid FROM m WHERE mgr IS NULL
      UNION ALL SELECT m.eid, level + 1, head_eid FROM m JOIN t ON m.mgr = t.eid),
a AS (SELECT m.eid, m.mgr AS above FROM m JOIN t USING (eid) WHERE m.mgr IS NOT NULL
      UNION ALL SELECT a.eid, m.mgr FROM a JOIN m ON a.above = m.eid WHERE m.mgr IS NOT NULL),
n AS (SELECT above AS eid, count(*) AS reports FROM a GROUP BY above)
SELECT m.eid, t.level, t.head_eid, CASE WHEN t.eid IS NOT NULL THEN coalesce(n.reports, 0) END AS reports
FROM m LEFT JOIN t USING (eid) LEFT JOIN n USING (eid)
"""
