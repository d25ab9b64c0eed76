"""Word counts over application log text.

Tokens are the pieces between single spaces (a tab is not a separator);
empty pieces at the end of a line are dropped and other empty pieces are
the token ``''`` (an empty line gives one ``''``). There is no case
folding or trimming. The stop list removes small numbers; the tokens it
removes are counted as dirty tokens.

Scale notes: tokens are produced by ``explode`` in the scan's stage and
counted with partial aggregation, so frequent words collapse map-side.
``word_count_observed`` returns the counts and the dirty-token total from
one pass, with the total gathered by ``DataFrame.observe``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.delimited import split_fields
from clickscope.operators.relational import count_by_key
from clickscope.session import scratch_path
from clickscope.sinks.files import sink_text
from clickscope.sources.files import read_lines

log = logging.getLogger(__name__)

# The stop list: the numbers 1 to 10 and 12, as exact text ("11" is not on it).
STOP_WORDS = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "12"]


def tokenize(lines: DataFrame, keep_empty: bool = False, line_col: str = "line") -> DataFrame:
    """One row per token, as ``word``."""
    words = lines.select(F.explode(split_fields(F.col(line_col), " ")).alias("word"))
    return words if keep_empty else words.where(F.col("word") != "")


def filter_stop_list(tokens: DataFrame, stop: list[str] | DataFrame = STOP_WORDS) -> DataFrame:
    """Drop tokens on the stop list. A list becomes an ``IN`` test; a stop
    table (one ``word`` column) is anti-joined."""
    if isinstance(stop, DataFrame):
        return tokens.join(stop.select("word"), "word", "left_anti")
    return tokens.where(~F.col("word").isin(*stop))


def word_count(lines: DataFrame, stop: list[str] = STOP_WORDS) -> DataFrame:
    """Case-sensitive counts of tokens not on the stop list (the empty
    token included)."""
    tokens = tokenize(lines, keep_empty=True)
    return filter_stop_list(tokens, stop).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def dirty_token_count(lines: DataFrame, stop: list[str] = STOP_WORDS) -> DataFrame:
    """One row: how many token occurrences the stop list removes."""
    tokens = tokenize(lines, keep_empty=True)
    return tokens.agg(F.count_if(F.col("word").isin(*stop)).alias("n"))


def word_count_observed(
    lines: DataFrame, stop: list[str] = STOP_WORDS
) -> tuple[DataFrame, Observation]:
    """Word counts plus an observation holding ``dirty`` (tokens the stop
    list removed), filled in by the same pass that computes the counts."""
    observation = Observation("dirty_tokens")
    tokens = tokenize(lines, keep_empty=True).observe(
        observation, F.count_if(F.col("word").isin(*stop)).alias("dirty")
    )
    counts = tokens.where(~F.col("word").isin(*stop)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts, observation


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def tokenize_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-empty token with its number of occurrences."""
    return count_by_key(tokenize(read_lines(spark, data_dir, "app_log")), "word")


def word_count_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Count the words, write them as ``word TAB n`` text lines, and report how
    many tokens the stop list removed; all from one pass over the log. Returns
    the counts as read back from the text."""
    counts, dirty = word_count_observed(read_lines(spark, data_dir, "app_log"))
    path = out_path or scratch_path(spark, "word-count")
    sink_text(counts, path, ["word", "n"])
    log.info("the stop list removed %s tokens", dirty.get["dirty"])
    n = F.substring_index("value", "\t", -1)  # a word may hold tabs itself
    word = F.left("value", F.length("value") - F.length(n) - 1)
    return spark.read.text(path, lineSep="\n").select(word.alias("word"), n.cast("bigint").alias("n"))


def dirty_token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dirty_token_count(read_lines(spark, data_dir, "app_log"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TOKENS_SQL = """
WITH t AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM app_log
)
"""

TOKENIZE_LINES_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word"
WORD_COUNT_SQL = _TOKENS_SQL + f"SELECT word, count(*) AS n FROM t WHERE word NOT IN ({_STOP_SQL}) GROUP BY word"
DIRTY_TOKEN_COUNT_SQL = _TOKENS_SQL + f"SELECT count(*) FILTER (WHERE word IN ({_STOP_SQL})) AS n FROM t"
