"""Remove lines that many documents repeat, keeping the newest copy.

Known lines live in sorted runs of line hashes. Documents arrive in batches,
newest first; a batch merge-anti-joins the runs, and the lines that none of
them holds are first seen here, so this batch has their newest copy. They
become a new run. Once a level has gathered ``fan_in`` runs they are merged
into one run of the next level, so a batch only ever meets a few runs and a
line hash is rewritten a logarithmic number of times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import stored
from clickscope.sources.files import read_table

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A line is known by 128 bits, as two numbers.
LINE = ["line_hash", "line_check"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column, min_chars: int) -> Column:
    """Hash of a line without outer white space and ASCII case; null if the
    line is shorter than ``min_chars`` code points."""
    bare = F.btrim(line, F.lit(_SPACES))
    key = F.translate(bare, _UPPER, _UPPER.lower())
    return F.when(
        F.length(bare) >= min_chars,
        F.struct(F.xxhash64(key).alias(LINE[0]), F.xxhash64(F.lit(1), key).alias(LINE[1])),
    )


class LineRuns:
    """Levelled sorted runs of (line, newest document that holds it)."""

    def __init__(self, fan_in: int = 2):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose line is in no run."""
        for run in self.runs():
            batch = batch.join(run.hint("merge"), LINE, "left_anti")
        return batch

    def add(self, batch: DataFrame) -> None:
        """Store the new lines of ``batch`` (one row per line) as a run, then
        merge every level that is full."""
        self._put(0, self.unseen(batch))

    def _put(self, level: int, lines: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        run = stored(lines.sortWithinPartitions(*LINE), f"line-run-{level}")
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            merged = reduce(DataFrame.unionByName, full)
            self._put(level + 1, merged.repartition(*LINE))


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, fan_in: int = 2
) -> DataFrame:
    """Drop every line that at least ``min_docs`` documents hold, except in the
    document with the largest doc_id among them.

    Lines are compared without outer white space and ASCII case; lines shorter
    than ``min_chars`` always stay. Returns the rows and columns of ``docs``
    with the remaining lines as ``text``, followed by n_lines and n_dropped
    (columns of these names are replaced). A null text counts as one empty
    line and becomes empty. Rows with the same doc_id count as one document,
    rows without a doc_id keep all lines, and an empty table stays empty.
    """
    bounds = docs.agg(
        F.percentile_approx("doc_id", [i / batches for i in range(1, batches)]).alias("bounds")
    ).first()["bounds"] or []
    newest_first = sum((F.col("doc_id") <= b).cast("int") for b in bounds) if bounds else F.lit(0)
    keys = F.array_distinct(
        F.filter(F.transform(_lines(F.col("text")), lambda x: _line_hash(x, min_chars)), lambda k: k.isNotNull())
    )
    held = stored(
        docs.where("doc_id is not null").select("doc_id", newest_first.alias("batch"), F.inline(keys)),
        "document-lines",
    )

    known = LineRuns(fan_in)
    for batch in range(len(bounds) + 1):
        known.add(held.where(F.col("batch") == batch).groupBy(*LINE).agg(F.max("doc_id").alias("newest")))

    common = held.groupBy(*LINE).agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") >= min_docs)
    newest = stored(reduce(DataFrame.unionByName, known.runs()).join(common, LINE), "common-lines")
    dropped = (
        held.join(newest, LINE)
        .where("doc_id < newest")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(*LINE)).alias("dedup_dropped"))
    )
    lines, gone = _lines(F.col("text")), F.col("dedup_dropped")
    kept = F.when(gone.isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains(gone, _line_hash(x, min_chars)), F.lit(False)))
    )
    rows = docs.join(dropped, "doc_id", "left").withColumn("dedup_kept", kept)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.size(lines).cast("long")
    return rows.select(
        *[F.array_join("dedup_kept", "\n").alias(c) if c == "text" else F.col(c) for c in columns],
        n_lines.alias("n_lines"),
        (n_lines - F.size("dedup_kept")).alias("n_dropped"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and a checksum of the rest."""
    kept = dedup_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
