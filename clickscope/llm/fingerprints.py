"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once. The top bits of the hash choose a bin,
and each bin keeps its smallest value. An empty bin borrows from a full one
that a random order of its own picks, so it agrees between two documents as
often as a full bin would. Of each bin only the low 8 bits are stored; two
documents then agree by chance in one of 256 bins, which the estimate of their
likeness takes off again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.tables import SPACE
from clickscope.session import stored
from clickscope.sources.files import read_table

_WORDS = 5
_BIN_BITS = 7
_BINS = 1 << _BIN_BITS
_CODES = 1 << 8
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - _BIN_BITS)


def _fill(full: Column) -> Column:
    """One value for each bin, in bin order, from the values of full bins."""

    def borrow(number: Column) -> Column:
        donor = F.array_min(F.transform(full, lambda v: F.struct(F.xxhash64(number, _bin(v)), v.alias("value"))))
        low_bits = donor["value"].bitwiseAND((1 << (64 - _BIN_BITS)) - 1)
        return F.shiftleft(number, 64 - _BIN_BITS).bitwiseOR(low_bits)

    every = F.sequence(F.lit(0).cast("long"), F.lit(_BINS - 1).cast("long"))
    empty = F.array_except(every, F.transform(full, _bin))
    return F.sort_array(F.concat(full, F.transform(empty, borrow)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as 256 hexadecimal digits, two for each bin.

    Words are split at ASCII white space and compared without ASCII case;
    fewer than five make one shingle. Null texts and texts without a word have
    an empty fingerprint.
    """
    bare = F.btrim(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), F.lit(" \t\n\x0b\x0c\r"))

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (_WORDS - 1), F.lit(1)))
        return F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, _WORDS))))

    def smallest(values: Column) -> Column:
        new_bin = lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(values, i - 1)))
        return F.filter(values, new_bin)

    digits = lambda v: F.substring(F.hex(v.bitwiseAND(_CODES - 1) + _CODES), 2, 2)
    bins = _let(_let(_let(F.split(bare, SPACE + "+"), shingles), smallest), _fill)
    return F.when(bare == "", "").otherwise(F.array_join(F.transform(bins, digits), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common,
    from 0 to 1. Two empty fingerprints are alike, an empty one is unlike any other."""
    places = F.sequence(F.lit(1), F.lit(2 * _BINS - 1), F.lit(2))
    equal = F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(2)) == F.substring(b, i, F.lit(2))))
    chance = 1 / _CODES
    estimate = F.greatest(F.lit(0.0), (equal / _BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(estimate)


def next_documents(ids: DataFrame) -> DataFrame:
    """The next smaller doc_id of each (the largest after the smallest), as
    (doc_id, next_id). Ids are ordered within ranges, then across them."""
    ranges = stored(
        ids.select("doc_id").dropna().distinct().repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()),
        "id-ranges",
    )
    ends = ranges.groupBy("part").agg(F.max("doc_id").alias("top"))
    down, everything = Window.orderBy(F.desc("top")), Window.partitionBy()
    following = ends.select("part", F.coalesce(F.lead("top").over(down), F.max("top").over(everything)).alias("top"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return (
        ranges.withColumn("inside", inside)
        .join(following, "part")
        .select("doc_id", F.coalesce("inside", "top").alias("next_id"))
    )


def edited_texts(docs: DataFrame, next_ids: DataFrame) -> DataFrame:
    """Every text (null: empty) with its last third replaced by the beginning
    of the next document, as (doc_id, text, edited). The replacement has as
    many code points as the third, or all there are. Where several rows share
    the next doc_id, the first beginning in text order is taken. Rows without
    a doc_id are left out.

    Both joins below read the texts by doc_id in the same way, so Spark moves
    them once and uses them twice.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    wanted = stored(
        texts.select("doc_id", third.alias("third")).join(next_ids, "doc_id").withColumnRenamed("doc_id", "edited_id"),
        "wanted-beginnings",
    )
    beginnings = (
        texts.join(wanted, F.col("doc_id") == F.col("next_id"))
        .select("edited_id", F.left("text", F.col("third")).alias("beginning"))
        .groupBy("edited_id")
        .agg(F.min("beginning").alias("beginning"))
    )
    edited = F.concat(F.left("text", F.length("text") - third), F.coalesce("beginning", F.lit("")))
    return texts.join(beginnings, F.col("doc_id") == F.col("edited_id"), "left").select(
        "doc_id", "text", edited.alias("edited")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the
    document is to that copy and to the next document."""
    docs = read_table(spark, data_dir, "documents")
    next_ids = stored(next_documents(docs), "next-documents")
    prints = stored(
        edited_texts(docs, next_ids).select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
        ),
        "fingerprints",
    )
    of_next = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        prints.join(next_ids, "doc_id", "left")
        .join(of_next.dropDuplicates(["next_id"]), "next_id", "left")
        .select(
            *prints.columns,
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
