"""Range lookups on unsigned 32-bit keys (IP ranges) without nested loops.

A plain ``between`` join has no equality key, so Spark would plan it as a
nested loop over every pair. Here every range is listed once for each
2^16-wide block of keys it touches, and the join is an equi-join on the
block plus the ``between`` test. The listing grows by at most one row per
block boundary a range crosses, so it is bounded by ranges + 65,536.

The listing is saved as a table first, so Spark knows its size and
chooses between a broadcast and a shuffle join on the block by its own rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import stored

BLOCK_BITS = 16


def _block(key: Column) -> Column:
    return F.shiftright(key, BLOCK_BITS)


def ranges_from_ends(ends: DataFrame, end_col: str = "ip_end", start_col: str = "ip_start") -> DataFrame:
    """Rebuild explicit starts for a gap-free table that stores only range
    ends: each range starts at the previous end + 1, the first at 0.

    Computed in two levels so no task sees the whole table: the previous
    end inside the same 2^16 block comes from a window per block; the
    first range of a block takes the largest end of the nearest lower
    block, found over one row per block (at most 65,536 rows).
    """
    end = F.col(end_col)
    blocked = ends.withColumn("_blk", _block(end))
    in_block = Window.partitionBy("_blk").orderBy(end)
    with_prev = blocked.withColumn("_prev", F.lag(end).over(in_block))
    block_max = blocked.groupBy("_blk").agg(F.max(end).alias("_blk_max"))
    lower = block_max.select(
        "_blk", F.lag("_blk_max").over(Window.orderBy("_blk")).alias("_lower_max")
    )
    joined = with_prev.join(F.broadcast(lower), "_blk", "left")
    start = F.coalesce(F.col("_prev"), F.col("_lower_max"))
    return joined.select(
        F.coalesce(start + 1, F.lit(0).cast("bigint")).alias(start_col),
        *[c for c in ends.columns],
    )


def explode_blocks(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """One row per (range, block touched), with the block in ``_blk``."""
    start, end = F.col(start_col), F.col(end_col)
    return ranges.where(start <= end).withColumn(
        "_blk", F.explode(F.sequence(_block(start), _block(end)))
    )


def range_lookup(
    keys: DataFrame,
    key_col: str,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    attrs: Sequence[str],
    how: str = "left",
    matched_col: str | None = None,
) -> DataFrame:
    """Attach ``attrs`` of the range with ``start <= key <= end``.

    Ranges must not overlap. With ``how='left'`` keys outside every range
    (gaps, NULL keys) keep NULL attributes; ``matched_col`` names an
    optional boolean telling whether a range was found.
    """
    listed = explode_blocks(ranges, start_col, end_col).select(
        "_blk", F.col(start_col).alias("_lo"), F.col(end_col).alias("_hi"), *attrs
    )
    listed = stored(listed, "range-blocks")
    key = F.col(key_col)
    left = keys.withColumn("_kblk", _block(key))
    cond = (left["_kblk"] == listed["_blk"]) & key.between(listed["_lo"], listed["_hi"])
    joined = left.join(listed, cond, how)
    if matched_col:
        joined = joined.withColumn(matched_col, F.col("_lo").isNotNull())
    return joined.drop("_kblk", "_blk", "_lo", "_hi")
