"""How visitors move through the site: paths that many visits share, and the
pages that moves lead to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.graphs import link_importance
from clickscope.operators.timeline import last_before, with_previous
from clickscope.plans.visitors import page_views, visit_sessions
from clickscope.session import stored
from clickscope.sources.files import read_lines

VISIT = ["guid", "visit_start"]


def pages_in_visits(views: DataFrame, visits: DataFrame) -> DataFrame:
    """Views with a url as guid, visit_start, time, url and ``before``, the view
    before it in the same visit (NULL for the first)."""
    starts = visits.select("guid", F.col("visit_start").alias("time"))
    found = last_before(views.where("url != ''").distinct(), starts, "guid", "time", [])
    pages = found.select("guid", F.col("last.time").alias("visit_start"), "time", "url")
    return with_previous(pages, VISIT, ["time", "url"])


def frequent_paths(pages: DataFrame, visits: int, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more pages that at least ``min_share`` of all
    ``visits`` went through in this order, whatever lay between.

    ``pages`` is as ``pages_in_visits`` returns it. Paths grow by one page in
    each round. For every path a visit holds, only the earliest place where it
    is complete is kept; the next page is looked for behind that. So a visit
    with very many views adds one row per path, and of its views only those
    are looked at that come first behind such a place.
    """

    def frequent(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("path").agg(F.count("*").alias("visits"))
        return counts.withColumn("share", F.col("visits") / F.lit(visits)).where(F.col("share") >= min_share)

    pages = pages.where("before is null or before.url != url").select(*VISIT, "url", "time")
    place = F.struct("time", "url")
    # ``again`` is the place where the visit saw the same page before.
    seen = stored(
        with_previous(pages, [*VISIT, "url"], ["time"]).select(
            *VISIT, "url", place.alias("place"), F.when(F.col("before").isNotNull(), F.struct("before.time", "url")).alias("again")
        ),
        "pages-seen",
    )
    held = seen.where("again is null").select(*VISIT, F.array("url").alias("path"), F.col("place").alias("end"))
    known = stored(frequent(held), "frequent-pages")
    seen = seen.join(known.select(F.get("path", 0).alias("url")), "url", "left_semi")
    held, found = held.join(known, "path", "left_semi"), [known.where("false")]
    while not known.isEmpty():
        reached = held.groupBy(*VISIT).agg(F.min("end").alias("from"), F.max("end").alias("upto"))
        ahead = seen.join(reached, VISIT).where("place > from and (again is null or again <= upto)")
        longer = (
            held.join(ahead.select(*VISIT, "url", "place", "again"), VISIT)
            .where("place > end and (again is null or again <= end)")
            .select(*VISIT, F.concat("path", F.array("url")).alias("path"), F.col("place").alias("end"))
        )
        # A path can only be frequent if it is so without its first page.
        tails = known.select(F.col("path").alias("tail"))
        longer = stored(longer.join(tails, F.expr("slice(path, 2, size(path) - 1) = tail"), "left_semi"), "paths")
        known = stored(frequent(longer), "frequent-paths")
        held = longer.join(known, "path", "left_semi")
        found.append(known)
    return reduce(DataFrame.union, found)


def page_importance(pages: DataFrame) -> DataFrame:
    """Pages ranked by where visitors' moves lead: url, importance, and the
    moves to and from each. A move goes to another page within a visit."""
    moves = stored(
        pages.where("before.url != url").groupBy(F.col("before.url").alias("source"), F.col("url").alias("target")).agg(F.count("*").alias("n")),
        "page-moves",
    )
    urls = stored(pages.select(F.col("url").alias("id")).distinct(), "pages")
    moves_in = moves.groupBy(F.col("target").alias("id")).agg(F.sum("n").alias("moves_in"))
    moves_out = moves.groupBy(F.col("source").alias("id")).agg(F.sum("n").alias("moves_out"))
    ranked = link_importance(urls, moves).join(moves_in, "id", "left").join(moves_out, "id", "left")
    return ranked.select(
        F.col("id").alias("url"), "importance",
        F.coalesce("moves_in", F.lit(0)).alias("moves_in"), F.coalesce("moves_out", F.lit(0)).alias("moves_out"),
    )


def frequent_page_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    views = page_views(read_lines(spark, data_dir, "track_log"))
    visits = stored(visit_sessions(views), "visits")
    return frequent_paths(pages_in_visits(views, visits), visits.count())


def page_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    views = page_views(read_lines(spark, data_dir, "track_log"))
    return page_importance(stored(pages_in_visits(views, visit_sessions(views)), "pages-in-visits"))
