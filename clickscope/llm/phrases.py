"""Mine phrases whose words occur together more often than apart.

Every word begins a suffix: itself and the words after it, up to the longest
phrase. All suffixes with the same leading words meet in one task, where a
multikey three-way quicksort orders pointers to them: it splits them by their
first word into smaller, equal and larger ones, sorts the equal ones by the
next word, and so on. The equal parts are phrases and their sizes the counts;
a part with too few suffixes is given up at once.

Suffixes are dealt by ranges of a code made of hashes of their words, leading
word first. The ranges hold about as many suffixes each, so a frequent word,
or a frequent pair, is spread over several tasks. Only phrases at the border
of a range can be in more than one; their counts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.tables import slices
from clickscope.session import stored
from clickscope.sources.files import read_table

MAX_WORDS = 5
#: Bits that each word's hash gives to the code of a suffix.
BITS = (20, 16, 12, 8, 7)
#: Bits of the code after the first 1, 2, ... words.
BELOW = [sum(BITS[k:]) for k in range(1, MAX_WORDS + 1)]

#: Line feed separates pieces of text, space the words of a piece; A-Z count as a-z.
_PLAIN = bytes.maketrans(
    b"\t.,;:!?\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " + b"\n" * 9 + b"abcdefghijklmnopqrstuvwxyz"
)


class Suffixes:
    """The suffixes of a text, as numbers of words in ``names``: ``words[k]``
    holds word k of each, or -1 beyond the end of its piece."""

    def __init__(self, text: bytes, lang: str, only_first: bool = False):
        text = text.translate(_PLAIN)
        raw = np.frombuffer(text, np.uint8)
        inside = (raw != 32) & (raw != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])]
        coded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
        names = coded.indices.to_numpy()
        piece = np.searchsorted(np.flatnonzero(raw == 10), starts).astype(np.int32)
        at = np.flatnonzero(np.diff(piece, prepend=-1)) if only_first else np.arange(len(names))
        self.names = coded.dictionary
        self.words = np.full((MAX_WORDS, len(at)), -1, np.int32)
        for k in range(MAX_WORDS):
            there = at[: np.searchsorted(at, len(names) - k)]
            self.words[k, : len(there)] = np.where(piece[there + k] == piece[there], names[there + k], -1)
        self.lang = lang

    def codes(self) -> np.ndarray:
        """Numbers that order suffixes by hashes of their words, the first word
        counting with the language."""
        hashes = pd.util.hash_array(np.array(self.names.to_pylist(), object), categorize=False)
        lang = pd.util.hash_array(np.array([self.lang], object), categorize=False)
        code = np.zeros(self.words.shape[1], np.uint64)
        for words, bits in zip(self.words, BITS):
            of_name = np.append((hashes ^ lang) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits), np.uint64(0))
            code = code << np.uint64(bits) | of_name[words]
        return code.astype(np.int64)

    def phrases(self, rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The first words of the given suffixes, joined by spaces."""
        columns = [
            self.names.take(pa.array(words[rows], mask=(words[rows] < 0) | (lengths <= k)))
            for k, words in enumerate(self.words)
        ]
        return pc.binary_join_element_wise(*columns, b" ", null_handling="skip")


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, one piece or more each."""
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist()
        yield lang, b"\n".join(text or b"" for text in texts)


def deal_suffixes(docs: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Suffixes of all texts (lang, text), equal ones of a batch counted and
    sent once, in packets for each range between ``bounds``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for lang, text in (x for batch in batches for part in slices(batch, "text") for x in _by_language(part)):
            suffixes = Suffixes(text, lang)
            codes = suffixes.codes()
            order = np.argsort(codes)
            words = suffixes.words[:, order]
            first = np.flatnonzero(np.concatenate(([True], (words[:, 1:] != words[:, :-1]).any(0)))[: len(order)])
            counts = np.diff(first, append=len(order)).astype("<u4")
            phrases = suffixes.phrases(order[first], np.full(len(first), MAX_WORDS)).to_pylist()
            cuts = [0, *np.searchsorted(codes[order][first], bounds).tolist(), len(first)]
            rows = [
                (cell, lang, packer.compress(b"\n".join(phrases[a:b])), packer.compress(counts[a:b].tobytes()))
                for cell, (a, b) in enumerate(zip(cuts, cuts[1:]))
                if a < b
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], names)

    names, types = ["cell", "lang", "suffixes", "counts"], [pa.int32(), pa.string(), pa.binary(), pa.binary()]
    return docs.select("lang", F.col("text").cast("binary")).mapInArrow(
        run, "cell int, lang string, suffixes binary, counts binary"
    )


def sort_suffixes(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases that begin at least ``least`` suffixes, as (suffix, words of the
    phrase, count), by multikey three-way quicksort."""
    parts = [(np.arange(words.shape[1]), 0)]
    while parts:
        rows, depth = parts.pop()
        if counts[rows].sum() < least:
            continue
        here = words[depth][rows]
        pivot = here[len(here) // 2]
        parts += [(rows[here < pivot], depth), (rows[here > pivot], depth)]
        equal = rows[here == pivot]
        total = int(counts[equal].sum())
        if pivot >= 0 and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < MAX_WORDS:
                parts.append((equal, depth + 1))


def _border_phrases(words: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """All phrases that reach over a border, however rare, in the same form.
    ``shared`` is the number of leading words a suffix may have in common with
    the border."""
    rows, group = np.arange(len(shared)), np.zeros(len(shared), np.int64)
    for depth in range(MAX_WORDS):
        on = (shared[rows] > depth) & (words[depth][rows] >= 0)
        rows, group = rows[on], group[on]
        _, first, group = np.unique(group << 32 | words[depth][rows], return_index=True, return_inverse=True)
        totals = np.bincount(group, counts[rows]).astype(np.int64)
        yield from zip(rows[first].tolist(), [depth + 1] * len(first), totals.tolist())


def count_phrases(docs: DataFrame, least: int = 100, range_bytes: int = 6_000_000) -> DataFrame:
    """Phrases of up to five words that occur at least ``least`` times in the
    texts of a language: lang, phrase, words and n. A row with an empty phrase
    and 0 words counts all words of the language.

    A task sorts the suffixes of about ``range_bytes`` of text. The borders of
    the ranges come from a sample, but counts are exact with any borders.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = total // range_bytes + 1
    bounds = np.zeros(0, np.int64)
    if ranges > 1:
        some = docs.sample(min(1.0, 60_000 * ranges / total), seed=1).select("lang", F.col("text").cast("binary"))

        def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, text in (x for batch in batches for part in slices(batch, "text") for x in _by_language(part)):
                yield pa.RecordBatch.from_arrays([pa.array(Suffixes(text, lang).codes())], ["code"])

        shares = [i / ranges for i in range(1, ranges)]
        found = some.mapInArrow(codes, "code bigint").agg(F.percentile_approx("code", shares, 20 * ranges)).first()[0]
        bounds = np.unique(np.array(found or [], np.int64))

    def count(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        cell = table["cell"][0].as_py()
        found: list[pa.Table] = []
        for lang in pc.unique(table["lang"]).to_pylist():
            rows = table.filter(pc.equal(table["lang"], lang))
            suffixes = Suffixes(b"\n".join(map(unpack, rows["suffixes"].to_pylist())), lang, only_first=True)
            counts = np.frombuffer(b"".join(map(unpack, rows["counts"].to_pylist())), "<u4").astype(np.int64)
            codes, shared = suffixes.codes(), np.zeros(len(counts), np.int64)
            for bound in bounds[max(cell - 1, 0) : cell + 1]:
                shared = np.maximum(shared, sum((codes >> below == bound >> below).astype(np.int64) for below in BELOW))
            phrases = [x for x in sort_suffixes(suffixes.words, counts, least) if shared[x[0]] < x[1]]
            phrases += _border_phrases(suffixes.words, counts, shared)
            at, words, n = np.array(phrases, np.int64).reshape(-1, 3).T
            text = suffixes.phrases(at, words).cast(pa.string()).to_pylist()
            columns = [[lang] * (len(at) + 1), [*text, ""], [*words, 0], [*n, counts.sum()]]
            found.append(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema))
        return pa.concat_tables(found)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])
    partial = deal_suffixes(docs, bounds).groupBy("cell").applyInArrow(count, "lang string, phrase string, words int, n bigint")
    totals = partial.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return totals.where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, range_bytes: int = 6_000_000) -> DataFrame:
    """The phrases of each language whose parts belong together most.

    Texts are split at punctuation and line ends, and words at spaces and tabs;
    A-Z count as a-z. A phrase of two to five words that occurs a >= ``least``
    times is cut in two after each of its words. With l and r occurrences of
    the parts and n words in all, a cut scores 1000 * a * n / (l * r), rounded
    down, and the lowest cut counts. Phrases that never occur outside a longer
    one are left out. Returns the first ``top`` of each language: lang, rank,
    phrase, a, l, r, n, score. Rows of ``docs`` (lang, text) without a language
    count as ``und``; null and empty texts have no phrases; repeated rows count
    each time; an empty table stays empty.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = stored(count_phrases(docs, least, range_bytes), "phrases")
    # Stored apart, so that Spark sees how few languages there are and doesn't gather each in one task to join them.
    everything = stored(found.where("words = 0").select("lang", F.col("n").alias("all_words")), "language-sizes")
    long = found.where("words > 1")

    # A longer phrase is as frequent as a part of it only if one a word longer is.
    shorter = lambda cut: F.call_function("substring_index", F.col("phrase"), F.lit(" "), cut)
    inside = F.explode(F.array(shorter(F.col("words") - 1), shorter(1 - F.col("words")))).alias("phrase")
    held = long.where("words > 2").select("lang", inside, "n").groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    free = long.join(held, ["lang", "phrase"], "left").where("held is null or held < n").drop("held")

    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    whole = lambda *names: [F.col(name).cast("decimal(20,0)") for name in names]
    a, n, l, r = whole("a", "n", "l", "r")
    cuts = (
        free.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .select("*", shorter(F.col("k")).alias("first"), shorter(F.col("k") - F.col("words")).alias("rest"))
        .join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(everything.withColumnRenamed("all_words", "n"), "lang")
        .withColumn("dividend", (a * n * 1000).cast("decimal(38,0)"))
        .withColumn("divisor", (l * r).cast("decimal(38,0)"))
        .withColumn("score", F.expr("dividend div divisor"))
    )
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
