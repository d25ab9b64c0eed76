"""Events in time, per key: the busiest span, and the last value known.

Both cut time into blocks and work on one key and block at a time, so a key
that holds a large share of all events is spread over many tasks. What has to
cross a border between blocks is carried over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_in_span(events: DataFrame, key: str, second: str, span: int = 3600, block: int = 21_600) -> DataFrame:
    """The most events of each key within any ``span`` seconds.

    ``second`` is a whole number; rows without one are left out. A span begins
    with an event and excludes its end. Returns key, events (all of them),
    peak and peak_second, where the earliest such span begins. ``block`` is
    the length of a time block, at least ``span``.
    """
    counts = (
        events.where(F.col(second).isNotNull())
        .groupBy(key, F.col(second).cast("bigint").alias("second"))
        .agg(F.count("*").alias("n"))
    )
    # An event counts for spans that begin in its own block or late in the one before.
    own, earliest = F.floor(F.col("second") / block), F.floor((F.col("second") - span + 1) / block)
    copies = counts.select("*", own.alias("own"), F.explode(F.sequence(earliest, own)).alias("block"))
    ahead = Window.partitionBy(key, "block").orderBy("second").rangeBetween(0, span - 1)
    spans = copies.withColumn("in_span", F.sum("n").over(ahead)).where("own = block")
    best = F.max(F.struct("in_span", (-F.col("second")).alias("back")))
    return spans.groupBy(key).agg(F.sum("n").alias("events"), best.alias("best")).select(
        key, "events", F.col("best.in_span").alias("peak"), (-F.col("best.back")).alias("peak_second")
    )


def last_before(rows: DataFrame, known: DataFrame, key: str, time: str, value: list[str], block: str = "hour") -> DataFrame:
    """Add to every row the last of ``known`` with the same key at or before its time.

    Both tables have ``key`` and the timestamp ``time``. ``value`` names columns
    of ``known``; of several at the same time, the greatest counts, compared
    column by column. The result is ``rows`` and a struct ``last`` of the time
    and these columns, NULL if there is none. No row is lost or doubled, and
    rows without a key get NULL.
    """
    seen = F.struct(time, *value)
    both = (
        rows.select(key, time, F.struct(*rows.columns).alias("row"), F.lit(None).alias("seen"))
        .union(known.where(F.col(key).isNotNull()).select(key, time, F.lit(None), seen))
        .withColumn("block", F.date_trunc(block, time))
    )
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy(key, "block").agg(F.max("seen").alias("seen"))
        .select(key, "block", F.max("seen").over(earlier).alias("carried"))
        .where("carried is not null")
    )
    so_far = Window.partitionBy(key, "block").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("seen", F.max("seen").over(so_far))
        .where("row is not null")
        .join(carried, [key, "block"], "left")
        .select("row.*", F.coalesce("seen", "carried").alias("last"))
    )


def with_previous(rows: DataFrame, within: list[str], order: list[str], block: str = "hour") -> DataFrame:
    """Add to every row the one before it: a struct ``before`` of the columns
    ``order``, NULL for the first row of a group.

    ``rows`` has the columns ``within`` (the group) and ``order``, of which the
    first is a timestamp, and no row twice. Each time block is put in order by
    itself; only its first and last row take part in the step across blocks.
    """
    rows = rows.select(*within, *order, F.struct(*order).alias("row"), F.date_trunc(block, order[0]).alias("block"))
    inside = rows.withColumn("before", F.lag("row").over(Window.partitionBy(*within, "block").orderBy(*order)))
    ends = rows.groupBy(*within, "block").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    first_of_block = ends.withColumn("before", F.lag("last").over(Window.partitionBy(*within).orderBy("block")))
    columns = [c for c in within if c not in order]
    return inside.where("before is not null").select(*columns, *order, "before").union(
        first_of_block.select(*columns, "first.*", "before")
    )
