"""Near-duplicate documents: a similarity join by chosen paths.

A document is the set of its five-word shingles. Random trees branch the
documents by selected minwise tokens: at each node two random hash functions
are drawn, and a document moves on to the child named by its smallest shingle
under each. Similar sets share that shingle with a probability equal to their
similarity, so at 0.75 a pair stays together in 1.5 of the 2 children on
average and meets in one of five independent trees almost surely. Nodes that
have become small are compared exhaustively on the full sets.

The result is the connected components of the links, not the links, so a pair
that is already connected is never compared again. That keeps large groups of
near copies cheap: after the first tree, only nodes that still hold documents
of several components are looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.tables import slices
from clickscope.session import stored
from clickscope.sources.files import read_table

WORDS = 5  # words in a shingle
MIN_PERCENT = 75  # 100 * intersection size / union size of a link
TREES = 5
BRANCHES = 2
TOKENS = 32  # minwise tokens kept of each document
#: Pairs with fewer equal tokens are not compared in full. A pair at the
#: threshold has 24 on average and falls below this once in 10 million times.
LIKELY_TOKENS = 10
#: Size of the filter for documents to compare, 8 MB for any number of them.
FILTER_BITS = 1 << 26
NODE_DOCS = 2048  # a node of this size is compared exhaustively
MAX_DEPTH = 3

_random = np.random.default_rng(5)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FACTORS = _random.integers(1, 1 << 63, TOKENS, np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text.

    Fewer than five words form one shingle; no word gives an empty set. A
    word's hash is a difference of prefix sums of a polynomial in its bytes,
    moved back to position zero, so all words of all texts are hashed at once.
    """
    coded = [(text or "").encode() for text in texts]
    lengths = np.array([len(c) + 1 for c in coded])
    data = np.frombuffer(b" ".join(coded) + b" ", np.uint8)
    space = _IS_SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(space & ~before)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * _powers(_UNDO, len(data))[starts])
    text_of = np.searchsorted(np.cumsum(lengths), starts, "right")
    shingles = np.zeros(len(words), np.uint64)
    for i in range(min(WORDS, len(words))):
        n = len(words) - i
        shingles[:n] += words[i:] * _PLACES[i] * (text_of[i:] == text_of[:n])
    counts = np.bincount(text_of, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    shingles = _mix(shingles)
    return [np.unique(shingles[a : a + max(n - WORDS + 1, min(n, 1))]) for a, n in zip(firsts, counts)]


def _summary(shingles: np.ndarray) -> tuple[int, list[int], list[int] | None, bytes | None]:
    """Size, digest, minwise tokens and their low 16 bits."""
    if not len(shingles):
        return 0, [0, 0], None, None
    digest = np.array([shingles.sum(dtype=np.uint64), _mix(shingles * _FACTORS[0]).sum(dtype=np.uint64)])
    tokens = np.array([_mix(shingles * factor).min() for factor in _FACTORS])
    return len(shingles), digest.view(np.int64).tolist(), tokens.view(np.int64).tolist(), tokens.astype("<u2").tobytes()


def _map_texts(docs: DataFrame, row: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """``row`` of every text's shingles, after the text's doc_id."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                columns = list(zip(*map(row, shingle_sets(part["text"].to_pylist()))))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, columns)], names=["doc_id", *names]
                )

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {schema}")


def _map_groups(rows: DataFrame, work: Callable[[list[tuple]], Iterable[tuple]]) -> DataFrame:
    """Apply ``work`` to the rows of each value of the first column, which must
    be few; it returns pairs of numbers (a, b)."""
    key = rows.columns[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple] = []
        for _, group in groupby(stream, itemgetter(0)):
            found.extend(work(list(group)))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=pairs)
                found = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=pairs)

    pairs = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, "a bigint, b bigint")


def _likely(group: list[tuple]) -> Iterable[tuple]:
    """Members (node, doc_id) of a node that have to be compared, from rows
    (node, doc_id, low_bits, branch, crowded): those that agree with another
    one in enough tokens and have not met it before.

    Documents meet at the first root branch for which they have the same
    token, unless the node there was too large to compare (``crowded`` has a
    bit for each such branch). Below the root, ``branch`` is 0. Only the low
    16 bits of tokens are compared here.
    """
    tokens = np.frombuffer(b"".join(row[2] for row in group), "<u2").reshape(len(group), TOKENS)
    for i, (node, doc_id, _, branch, crowded) in enumerate(group):
        same = tokens == tokens[i]
        met = same[:, [b for b in range(branch) if not crowded >> b & 1]].any(1)
        met[i] = True
        if ((same.sum(1) >= LIKELY_TOKENS) & ~met).any():
            yield node, doc_id


def _links(group: list[tuple]) -> Iterable[tuple]:
    """Links between documents that aren't connected yet, from rows (group,
    doc_id, component, shingles). Every pair is compared on its full sets
    unless earlier links connect it: documents of the smallest component are
    taken first, until only one component is left."""
    group = list({row[1]: row for row in group}.values())
    sets = [np.frombuffer(row[3], "<u8") for row in group]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    component = np.unique([row[2] for row in group], return_inverse=True)[1]
    waiting = np.ones(len(group), bool)
    while True:
        members = np.bincount(component[waiting], minlength=len(group))
        if np.count_nonzero(members) < 2:
            return
        i = int(np.argmin(np.where(waiting, members[component], len(group) + 1)))
        waiting[i] = False
        own = np.zeros(len(names), np.int64)
        own[tokens[starts[i] : starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(own[tokens], starts)
        linked = waiting & (100 * shared >= MIN_PERCENT * (sizes + sizes[i] - shared))
        for j in np.flatnonzero(linked):
            if component[j] != component[i]:
                yield group[i][1], group[j][1]
                component[component == component[j]] = component[i]


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """The smallest id reachable from each linked id, as (doc_id, component).

    Alternates two steps until nothing changes: hang the larger neighbours of
    each id on its smallest neighbour, then do so with the smaller ones. The
    number of rows never grows, and the rounds needed follow the logarithm of
    the longest chain. If it is stopped after ``rounds``, equal components
    still mean connected documents, but not the other way round.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    before, done = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a").where("b > low").select("b", "low")
        edges = stored(moved.union(low).toDF("a", "b").distinct(), "component-edges")
        done += 1
        if done == rounds:
            return edges.groupBy("a").agg(F.min("b")).toDF("doc_id", "component")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("doc_id", "component")
        before = state


def _growing(rows: DataFrame) -> DataFrame:
    """``rows`` for a join. They grow with the corpus, so they are never sent
    to every task, and a small corpus takes the same way as a large one."""
    return rows.hint("merge")


def _large(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (node, ...) of small nodes with company, and of large ones."""
    sizes = rows.groupBy("node").agg(F.count("*").alias("docs")).where("docs > 1")
    rows = stored(rows.join(_growing(sizes), "node"), "tree-nodes")
    return rows.where(F.col("docs") <= NODE_DOCS), rows.where(F.col("docs") > NODE_DOCS)


def _branch(node: Column, tokens: Column, name: str = "node") -> Column:
    """The children of a node that a document moves on to."""
    number = [F.pmod(F.xxhash64(node, F.lit(i)), F.lit(TOKENS)).cast("int") for i in range(BRANCHES)]
    return F.explode(F.array(*[F.xxhash64(node, F.lit(i), F.get(tokens, n)) for i, n in enumerate(number)])).alias(name)


def grow_trees(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves of all trees that hold at least two documents, one row for each
    member: node, docs (size), doc_id, branch (at the root), and whether the
    leaf is ``deep``, below the root. ``documents`` has doc_id and tokens.
    Nodes that are still large at the greatest depth are returned whole.

    The second table has doc_id and ``crowded``, with a bit for each root
    branch at which the document came to a large node. It also holds those
    that are alone further down and so have no leaf there."""
    roots = documents.select(
        "doc_id", F.posexplode(F.slice("tokens", 1, TREES * BRANCHES)).alias("branch", "token")
    ).select(F.xxhash64("branch", "token").alias("node"), "doc_id", "branch", F.lit(False).alias("deep"))
    leaves, large = _large(roots)
    crowds = large.groupBy("doc_id").agg(F.expr("bit_or(shiftleft(1, branch)) AS crowded"))
    for _ in range(MAX_DEPTH):
        if large.isEmpty():
            return leaves, crowds
        deeper = large.join(_growing(documents), "doc_id").select(
            _branch(F.col("node"), F.col("tokens")), "doc_id", "branch", F.lit(True).alias("deep")
        )
        small, large = _large(deeper)
        leaves = leaves.union(small)
    return leaves.union(large), crowds


def _to_compare(leaves: DataFrame, crowds: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``leaves`` whose documents have to be compared in full."""
    small = leaves.where(F.col("docs") <= NODE_DOCS).join(_growing(classes.select("doc_id", "low_bits")), "doc_id")
    likely = _map_groups(
        small.join(_growing(crowds), "doc_id", "left").select(
            "node",
            "doc_id",
            "low_bits",
            F.when(F.col("deep"), 0).otherwise(F.col("branch")).alias("branch"),
            F.coalesce("crowded", F.lit(0)).alias("crowded"),
        ),
        _likely,
    ).toDF("node", "doc_id")
    return leaves.join(_growing(likely), ["node", "doc_id"], "left_semi").union(leaves.where(F.col("docs") > NODE_DOCS))


def _deal(leaves: DataFrame) -> DataFrame:
    """Cut large leaves into groups (group, doc_id, component).

    Documents of the leaf's largest component are connected already. Each of
    the others must meet every document, so the leaf becomes a grid: all its
    documents by chunk, times the others by chunk.
    """
    parts = leaves.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("component", "n").alias("main")
    )
    chunks = lambda n: F.ceil(F.greatest(n, F.lit(1)) / (NODE_DOCS // 2))
    rows = leaves.select("node", "doc_id", "component").join(parts.where("all > most"), "node").select(
        "*",
        chunks(F.col("all")).alias("across"),
        chunks(F.col("all") - F.col("most")).alias("down"),
        F.xxhash64("node", "doc_id").alias("at"),
    )
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    by_chunk = rows.select("*", F.pmod("at", "across").alias("x"), every("down").alias("y"))
    others = rows.where("component != main").select("*", every("across").alias("x"), F.pmod("at", "down").alias("y"))
    return by_chunk.union(others).select(F.xxhash64("node", "x", "y").alias("group"), "doc_id", "component").distinct()


def _filtered(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others.

    Each id sets one bit of a filter, which has the same size for any number
    of ids and so can be sent to every task. Texts are then picked while they
    are read, and none is moved. A full filter lets more of the others pass.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    rows = docs.select("doc_id", "text", F.bitmap_bucket_number(slot).alias("bucket")).join(F.broadcast(bits), "bucket")
    return rows.where(F.getbit(byte, (at % 8).cast("int")) == 1).select("doc_id", "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into near-duplicate components.

    Words are split at ASCII white space and compared without ASCII case.
    Returns one row per row of ``docs``: doc_id, n_shingles and component_id,
    the smallest doc_id that links lead to, the document itself included.
    Documents without words are linked with nothing. Rows with the same doc_id
    fall into one component, rows without one have none, and an empty table
    stays empty.
    """
    sums = stored(
        _map_texts(docs, _summary, "n_shingles bigint, digest array<bigint>, tokens array<bigint>, low_bits binary"),
        "shingle-sums",
    )
    # Documents with equal sets are one document from here on.
    equal = sums.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles")
    classes = stored(
        equal.agg(F.min(F.struct("doc_id", "tokens", "low_bits")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", "first.*"),
        "shingle-classes",
    )
    leaves, crowds = grow_trees(classes.select("doc_id", "tokens"))
    leaves = stored(_to_compare(leaves, crowds, classes), "tree-leaves")
    wanted = _filtered(docs, leaves)
    sets = stored(_map_texts(wanted, lambda s: (s.astype("<u8").tobytes(),), "shingles binary"), "shingle-sets")

    def compare(groups: DataFrame) -> DataFrame:
        rows = groups.join(_growing(sets), "doc_id").select("group", "doc_id", "component", "shingles")
        return stored(_map_groups(rows, _links), "links")

    # The first tree connects most near copies; large leaves go chunk by chunk.
    first = leaves.where(F.col("branch") < BRANCHES)
    chunk = F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("docs") / NODE_DOCS))
    links = compare(
        first.select(F.xxhash64("node", chunk).alias("group"), "doc_id", F.col("doc_id").alias("component"))
    )
    known = components(links, rounds=2)
    # The other trees, and the large leaves of the first, look for links
    # between the components found so far.
    rest = leaves.where((F.col("branch") >= BRANCHES) | (F.col("docs") > NODE_DOCS))
    labelled = rest.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    known = components(links.union(compare(_deal(labelled))))

    copies = classes.where("copies > 1").select("digest", F.col("doc_id").alias("same"))
    return (
        sums.select("doc_id", "n_shingles", "digest")
        .join(_growing(copies), "digest", "left")
        .withColumn("same", F.coalesce("same", "doc_id"))
        .join(_growing(known.withColumnRenamed("doc_id", "same")), "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "same").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate group."""
    found = near_duplicates(docs)
    later = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
