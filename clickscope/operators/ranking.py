"""Ranking, top-k and top-n-per-key operators.

``rank_top_n`` is the core: ``row_number`` over a window per key followed
by a ``rank <= n`` filter. Catalyst turns that filter into a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
``n`` rows per key: a key holding a third of all rows still shuffles only
``n`` rows per map task, never the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(cols: ColumnLike | Sequence[ColumnLike]) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_top_n(
    df: DataFrame,
    partition_by: ColumnLike | Sequence[ColumnLike],
    order_by: ColumnLike | Sequence[ColumnLike],
    n: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each partition in ``order_by`` order,
    numbered 1..n in ``rank_col``. Ties never add rows; give a complete
    ordering (for example a name ascending last) to make ties stable."""
    window = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def top_k_by_count(
    df: DataFrame, key: str, k: int = 5, count_col: str = "n"
) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their counts, ordered
    by count descending and then by key descending. Planned as a partial
    aggregation plus a bounded top-k (no full sort)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(key).desc()).limit(k)


def _ranked_values(ranked: DataFrame, key: str, value: str, out: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(value))))
    return ranked.groupBy(key).agg(F.transform(ordered, lambda s: s[value]).alias(out))


def top_values_per_key(
    df: DataFrame, key: str, value: str, n: int = 2, out: str = "top_values"
) -> DataFrame:
    """The ``n`` largest values of each key as a descending list; repeated
    values are kept. Each list holds at most ``n`` values."""
    ranked = rank_top_n(df.where(F.col(value).isNotNull()), key, F.col(value).desc(), n)
    return _ranked_values(ranked, key, value, out)


def top_values_salted(
    df: DataFrame,
    key: str,
    value: str,
    n: int = 2,
    salts: int = 16,
    out: str = "top_values",
) -> DataFrame:
    """``top_values_per_key`` for keys that hold a large share of the rows.

    Rows get a salt in ``[0, salts)`` from a hash of their own values, so
    a task recomputed after an executor loss assigns the same salts. The
    top ``n`` is taken per (key, salt) first, spreading a hot key over
    ``salts`` tasks, then per key over at most ``n * salts`` survivors. The
    salt is its own column, so keys are never rewritten. The result equals
    the unsalted one.
    """
    salted = df.where(F.col(value).isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int")
    )
    first = rank_top_n(salted, [key, "_salt"], F.col(value).desc(), n).drop("rank")
    ranked = rank_top_n(first, key, F.col(value).desc(), n)
    return _ranked_values(ranked, key, value, out)


def top_values_bounded(
    df: DataFrame, key: str, value: str, n: int = 5, out: str = "top_values"
) -> DataFrame:
    """Top ``n`` values per key holding at most ``n`` values per key in
    each task on both sides of the shuffle (partial and final
    ``WindowGroupLimit``); the list is always descending."""
    return top_values_per_key(df, key, value, n, out)


def limit_rows(df: DataFrame, n: int, order_by: ColumnLike | Sequence[ColumnLike]) -> DataFrame:
    """The first ``n`` rows in a stated order (never an arbitrary ``n``)."""
    return df.orderBy(*_cols(order_by)).limit(n)


def score_by_rank(df: DataFrame, column: str, scores: int = 5, ranges: int = 200) -> Column:
    """A score from 1 to ``scores`` by rank: 1 + floor(scores * L / N), where N
    is the number of rows and L how many of them have a lower value.

    Equal values score equally. Rows are counted by value, the values ranked
    within ranges of about equal size and then across them, so that no task
    orders the whole table; only the lowest value of each score leaves Spark.
    NULL scores NULL and doesn't count.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    is_date = dict(df.dtypes)[column] == "date"
    number = F.unix_date("value") if is_date else F.col("value")
    shares = [i / ranges for i in range(1, ranges)]
    bounds = counts.agg(F.percentile_approx(number, shares, 100 * ranges)).first()[0] or []
    span = F.lit(0)
    for bound in sorted(set(bounds)):
        span = span + (number > bound).cast("int")
    ranged = counts.withColumn("span", span)
    totals = ranged.groupBy("span").agg(F.sum("n").alias("held"))  # at most one row per range
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("span", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    lower = F.sum("n").over(Window.partitionBy("span").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    ranked = ranged.withColumn("lower", F.coalesce(lower, F.lit(0))).join(F.broadcast(starts), "span")
    everyone = totals.agg(F.sum("held")).first()[0] or 1
    score = F.floor((F.col("start") + F.col("lower")) * scores / F.lit(everyone)) + 1
    lowest = ranked.groupBy(score.cast("int").alias("score")).agg(F.min("value").alias("value")).collect()
    result = F.when(F.col(column).isNull(), F.lit(None))
    for row in sorted(lowest, key=lambda row: -row["score"]):
        result = result.when(F.col(column) >= F.lit(row["value"]), row["score"])
    return result.cast("int")
