"""Pack tokenized documents into training sequences of fixed length.

Only the lengths matter, and there are at most as many as a sequence has
tokens. So the work is done on their histogram: enumerate patterns of a few
lengths that fill a sequence exactly, fit by non-negative least squares how
often each should be repeated, round down, and pack what is left over by best
fit. Documents then take their places by rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from clickscope.llm.tables import slices
from clickscope.session import stored
from clickscope.sources.files import read_table

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that the vocabulary adds to the merged ones; they are recognised inside texts.
ADDED = {"<|endoftext|>": 50256}

#: White space as the vocabularies see it, and a long run of it without the
#: character that goes with the word after it.
WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_WHITE = re.compile(f"({WHITE}{{50000,}})(?={WHITE}|\\Z)")


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED)


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of the tokens of ``text``. Very long white space is encoded apart
    from the text around it, as SPLIT would run out of stack there."""
    parts = LONG_WHITE.split(text) if len(text) > 50_000 else [text]
    ids = [encoding.encode_to_numpy(part, allowed_special="all") for part in parts[::2]]
    for i, space in enumerate(parts[1::2]):
        ids.insert(2 * i + 1, np.array(encoding._encode_single_piece(space), np.uint32))
    return np.concatenate(ids)


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize the text of every row and cut it into pieces.

    A document is its token ids and ``end_id``. If it is longer than
    ``capacity`` it is cut into pieces of that length, the first of which may
    be shorter. ``ranks_path`` names a file of byte-level BPE ranks that every
    executor can read. Returns doc_id, piece, start (tokens before the piece),
    length, doc_tokens (of the whole document) and ids (little-endian unsigned
    32-bit numbers). A null or empty text is one piece that holds only ``end_id``.
    """
    schema = StructType(
        [
            docs.schema["doc_id"],
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", IntegerType()),
            StructField("doc_tokens", LongType()),
            StructField("ids", BinaryType()),
        ]
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            for part in slices(batch, "text"):
                rows: list[list] = [[] for _ in schema]
                for doc_id, text in zip(part["doc_id"], part["text"].to_pylist()):
                    ids = np.append(token_ids(encoding, text or ""), end_id).astype("<u4")
                    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        for column, value in zip(rows, (doc_id, piece, a, b - a, len(ids), ids[a:b].tobytes())):
                            column.append(value)
                types = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                rows[0] = [x.as_py() for x in rows[0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(rows, types)], names=schema.names
                )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def patterns(capacity: int) -> list[tuple[int, ...]]:
    """Lengths of one to four documents that fill a sequence exactly: any
    longest one, and the rest shared evenly by the others."""
    found = {(capacity,)}
    for longest in range(1, capacity):
        rest = capacity - longest
        for parts in (1, 2, 3):
            if parts <= rest:
                even = [rest // parts + (i < rest % parts) for i in range(parts)]
                found.add(tuple(sorted([longest, *even], reverse=True)))
    return sorted(found, reverse=True)


def fit_repeats(counts: np.ndarray, shapes: list[tuple[int, ...]], rounds: int = 400) -> np.ndarray:
    """Repeats x >= 0 of each pattern with the least squared error between the
    lengths they use and ``counts``, by accelerated projected gradient."""
    uses = np.zeros((len(counts), len(shapes)), np.float32)
    for column, shape in enumerate(shapes):
        for length in shape:
            uses[length, column] += 1
    step = 1 / np.linalg.norm(uses @ uses.T, 2)
    x = ahead = np.zeros(len(shapes), np.float32)
    speed = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * (uses.T @ (uses @ ahead - counts)))
        faster = (1 + (1 + 4 * speed**2) ** 0.5) / 2
        x, ahead, speed = new, new + (speed - 1) / faster * (new - x), faster
    return x


def best_fit(counts: Counter, capacity: int) -> Counter:
    """Pack the lengths of ``counts``, longest first, each into the fullest
    sequence that still has room. Works on groups of equal sequences."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        filled = []
        for room in sorted(r for r in open_by_room if r >= length):
            for shape, n in list(open_by_room[room].items()):
                if not left:
                    break
                fits = min(room // length, -(-left // n)) if n <= left else 1
                took = min(n, left // fits)
                open_by_room[room][shape] -= took
                if not open_by_room[room][shape]:
                    del open_by_room[room][shape]
                filled.append((room - fits * length, shape + (length,) * fits, took))
                left -= took * fits
        each = capacity // length
        if left >= each:
            filled.append((capacity - each * length, (length,) * each, left // each))
        if left % each:
            filled.append((capacity - left % each * length, (length,) * (left % each), 1))
        for room, shape, n in filled:
            open_by_room[room][shape] += n
    return sum(open_by_room.values(), Counter())


def plan_sequences(counts: dict[int, int], capacity: int) -> Counter:
    """How often to build each pattern, so that they use ``counts`` exactly."""
    wanted = np.zeros(capacity + 1, np.float32)
    for length, n in counts.items():
        wanted[length] = n
    shapes = patterns(capacity)
    left, plan = Counter(counts), Counter()
    repeats = fit_repeats(wanted, shapes)
    for i in np.argsort(-repeats):
        need = Counter(shapes[i])
        n = min(int(repeats[i]), *(left[length] // k for length, k in need.items()))
        if n > 0:
            plan[shapes[i]] = n
            left -= Counter({length: n * k for length, k in need.items()})
    return plan + best_fit(left, capacity)


def ranked(pieces: DataFrame, order: list[str], most: int, cell_rows: int = 50_000) -> DataFrame:
    """Add the ``rank`` of each row among those of equal length, from 0.

    Rows are ranked by ``order`` within random cells and then across them, so
    that a frequent length is spread over many tasks. ``most`` is the number
    of rows of the most frequent one.
    """
    cell = F.pmod(F.xxhash64(*order), F.lit(most // cell_rows + 1)).alias("cell")
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.groupBy("length", cell)
        .count()
        .select("length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("cell_start"))
    )
    rank = F.row_number().over(Window.partitionBy("length", "cell").orderBy(*order)) - 1 + F.col("cell_start")
    return pieces.select("*", cell).join(starts, ["length", "cell"]).withColumn("rank", rank).drop("cell", "cell_start")


def pack(pieces: DataFrame, capacity: int = 1024, cell_rows: int = 50_000) -> DataFrame:
    """Give every row of ``pieces`` a place in a sequence of ``capacity``.

    Needs doc_id, piece and length (1 to ``capacity``); all columns stay, and
    sequence_id and offset follow (columns of these names are replaced). Equal
    rows take separate places. An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, used = defaultdict(list), 0, Counter()
    for shape, n in plan_sequences(counts, capacity).items() if counts else ():
        offset = 0
        for length in shape:
            slots[length].append((used[length], n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    # At most one row per length, and as many slots as the plan has patterns.
    places = spark.createDataFrame(
        list(slots.items()), "length int, slots array<struct<first:bigint,n:bigint,sequence:bigint,offset:bigint>>"
    )

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["first"] + s["n"]))[0]
    return (
        ranked(pieces.select(*kept), ["doc_id", "piece"], max(counts.values(), default=0), cell_rows)
        .join(F.broadcast(places), "length")
        .withColumn("slot", slot)
        .select(
            *kept,
            (F.col("slot.sequence") + F.col("rank") - F.col("slot.first")).alias("sequence_id"),
            F.col("slot.offset").alias("offset"),
        )
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all pieces of ``docs``, with a checksum of their token ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids", "doc_tokens")
    return pack(stored(pieces, "token-pieces"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of 1024 tokens."""
    packed = packed_documents(read_table(spark, data_dir, "documents"))
    return packed.withColumn("length", F.col("length").cast("long"))
