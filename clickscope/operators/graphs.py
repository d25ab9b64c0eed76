"""Graphs held as tables of links: connected groups, and importance by links."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from each linked id.

    ``links`` has two columns of ids, in any direction; the result has the
    columns id and group. Ids linked only with themselves or NULL are left out.

    Every round hangs the larger neighbours of each id on its smallest one, and
    then the smaller ones. Long chains fold up, so the rounds needed follow the
    logarithm of their length, and the number of links never grows.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where(F.col(a) != F.col(b))
    edges, before = stored(edges.distinct(), "groups"), None
    while True:
        both = edges.union(edges.select("to", "id"))
        lowest = both.groupBy("id").agg(F.least("id", F.min("to")).alias("low"))
        larger = both.join(lowest, "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        lowest = larger.groupBy("id").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "id").where("to > low").select("to", "low")
        edges = stored(smaller.union(lowest).toDF("id", "to").distinct(), "groups")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("id", "group")
        before = state


def link_importance(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """How much a random walk along the links visits each node.

    ``nodes`` has the column id, no id twice; ``links`` has source, target and
    n, their number. With probability ``damping`` the walk follows a link, or
    goes anywhere from a node without links; otherwise it starts anew anywhere.
    Returns id and importance, which adds up to 1.

    Each round sends what the last one added one link further. Once these
    additions shrink evenly, all that is still to come follows from the last
    of them. ``tolerance`` bounds the relative error of every node: additions
    that shrank by factors between ``low`` and ``high`` go on doing so.
    """
    total = nodes.count()
    if not total:
        return nodes.select("id", F.lit(0.0).alias("importance"))
    leaving = links.groupBy(F.col("source").alias("id")).agg(F.sum("n").alias("all"))
    shares = stored(
        links.join(leaving.withColumnRenamed("id", "source"), "source").select("source", "target", (F.col("n") / F.col("all")).alias("share")),
        "link-shares",
    )
    start = (1 - damping) / total
    state = stored(
        nodes.join(leaving, "id", "left").select(
            "id", F.col("all").isNull().alias("ends"), F.lit(start).alias("importance"), F.lit(start).alias("added"), F.lit(1.0).alias("factor")
        ),
        "importance",
    )
    to_come = damping / (1 - damping)
    rest, error = 1.0, math.inf
    while error > tolerance:
        rest *= damping
        anywhere = state.where("ends").agg(F.coalesce(F.sum("added"), F.lit(0.0))).first()[0] / total
        moved = (
            shares.join(state.select(F.col("id").alias("source"), "added"), "source")
            .groupBy(F.col("target").alias("id"))
            .agg(F.sum(F.col("share") * F.col("added")).alias("moved"))
        )
        added = damping * (F.coalesce("moved", F.lit(0.0)) + anywhere)
        state = stored(
            state.join(moved, "id", "left").select(
                "id", "ends", (F.col("importance") + added).alias("importance"), added.alias("added"),
                F.try_divide(added, F.col("added")).alias("factor"),
            ),
            "importance",
        )
        low, high, newest = state.agg(F.min("factor"), F.max("factor"), F.max(F.col("added") / F.col("importance"))).first()
        error = rest * damping / start  # even if all that is left went to one node
        if high < 1:
            error = min(error, newest * max(high / (1 - high) - to_come, to_come - low / (1 - low)))
    return state.select("id", (F.col("importance") + to_come * F.col("added")).alias("importance"))
