"""Drawing block shares, numbering blocks, and mixing rows with any column names."""

import random
from itertools import accumulate
from math import comb, sqrt

from pyspark.sql import functions as F

from clickscope.llm import mixing


def test_drawn_shares_follow_the_hypergeometric_distribution(spark):
    draw = random.Random(1)
    rows = []
    for _ in range(400):
        total = draw.randrange(0, 120)
        rows.append((draw.randrange(total + 1), draw.randrange(total + 1), total, draw.random()))
    table = spark.createDataFrame(rows, "quota bigint, left bigint, total bigint, chance double")
    found = mixing._draw(F.col("quota"), F.col("left"), F.col("total"), F.col("chance"))
    for r in table.withColumn("drawn", found).collect():
        ways = [comb(r.left, n) * comb(r.total - r.left, r.quota - n) for n in range(r.quota + 1)]
        reached = list(accumulate(ways))
        assert r.drawn == next(n for n, ways_so_far in enumerate(reached) if ways_so_far > r.chance * reached[-1])


def test_shares_of_very_many_blocks(spark):
    quota, total = 10**8, 3 * 10**8
    drawn = mixing._draw(F.lit(quota), F.lit(total // 2), F.lit(total), F.rand(1))
    shares = [r.drawn for r in spark.range(20).select(drawn.alias("drawn")).collect()]
    spread = sqrt(quota * 0.25 * 2 / 3)
    assert len(set(shares)) > 15 and all(abs(n - quota / 2) < 5 * spread for n in shares)


def test_sums_before_cross_ranges(spark):
    draw = random.Random(2)
    rows = [(g, p, b, draw.randrange(9)) for g in "xy" for p in (1, 2) for b in draw.sample(range(60), 25)]
    table = spark.createDataFrame(rows, "source string, pass int, block bigint, size bigint")
    got = mixing.sums_before(table, "source", ["pass", "block"], "size", span=7).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.before == sum(size for g, p, b, size in rows if g == r.source and (p, b) < (r["pass"], r.block))


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, "some words " * (i % 5), "web", i, i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_shard int, mix_copy int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 0
