"""Pack documents into windows of tokens by best fit, longest first.

Documents longer than a window are first cut into full ones. Then every piece,
longest first, goes to the open window with the least room that still holds
it; a segment tree over the remaining room finds that window. Pieces of equal
length behave alike, so the plan is made for their counts: windows with equal
contents are a range of numbers, and both tree and plan stay as small as the
window, however many documents there are.

A window is padded unless it is full or as long as a power of two. What best
fit leaves open otherwise is joined end to end and cut anew, which cuts only
documents that would have been padded.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.packing import ranked, token_pieces
from clickscope.session import scratch_path, stored
from clickscope.sources.files import read_table


class OpenWindows:
    """Ranges (first window, number of windows) by the room they have left.

    A node of the segment tree knows whether any window below it is open.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _update(self, room: int) -> None:
        node = self.leaves + room
        self.any_open[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, room: int, first: int, windows: int) -> None:
        if windows and room:
            self.ranges[room].append((first, windows))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.ranges[room].pop()
        self._update(room)
        return taken

    def tightest(self, length: int) -> int | None:
        """The least room of an open window that is at least ``length``."""
        node = self.leaves + length
        while not self.any_open[node]:
            while node & 1:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places for ``counts`` pieces of each length, and the windows left open.

    A place is (length, first rank, pieces in each window, first window,
    offset): pieces of that length take it in order of rank, from the first
    rank on. An open range is (first window, windows, tokens in each).
    """
    rooms, places, windows = OpenWindows(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                new = -(-left // (capacity // length))
                first, n, room = windows, new, capacity
                windows += new
            else:
                first, n = rooms.take(room)
            each = min(room // length, left)
            used = min(n, left // each)
            places.append((length, rank, each, first, capacity - room))
            rooms.add(room, first + used, n - used)
            rooms.add(room - each * length, first, used)
            rank += each * used
            left -= each * used
    still_open = sorted((first, n, capacity - room) for room, found in rooms.ranges.items() for first, n in found)
    return np.array(places, np.int64).reshape(-1, 5), np.array(still_open, np.int64).reshape(-1, 3)


class Plan:
    """Where each piece goes, by its length and its rank among those of equal length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        places, still_open = best_fit_decreasing(counts, capacity)
        self.places = places[np.lexsort((places[:, 1], places[:, 0]))]
        self.keys = self._key(self.places[:, 0], self.places[:, 1])
        # Windows as long as a power of two stay as they are.
        self.open = still_open[still_open[:, 2] & (still_open[:, 2] - 1) != 0]
        ends = np.cumsum(self.open[:, 1] * self.open[:, 2])
        self.starts = ends - self.open[:, 1] * self.open[:, 2]
        self.windows = sum(counts.values())  # more than best fit uses
        # The tokens of open windows fill new ones; the rest is cut at powers of two.
        self.capacity, total = capacity, int(ends[-1]) if len(ends) else 0
        self.full, rest = total // capacity, total % capacity
        sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self.edges = self.full * capacity + np.cumsum([0, *sizes])

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 44) + rank

    def _joined(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, start and end of the joined window that holds token ``at``."""
        whole = at // self.capacity
        last = np.clip(np.searchsorted(self.edges, at, "right") - 1, 0, max(len(self.edges) - 2, 0))
        in_rest = whole >= self.full
        start = np.where(in_rest, self.edges[last], whole * self.capacity)
        end = np.where(in_rest, self.edges[np.minimum(last + 1, len(self.edges) - 1)], start + self.capacity)
        return np.where(in_rest, self.full + last, whole), start, end

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """Parts of the pieces as (piece, skipped, length, window, offset)."""
        _, first_rank, each, first, offset = self.places[np.searchsorted(self.keys, self._key(length, rank), "right") - 1].T
        nth = rank - first_rank
        window, offset = first + nth // each, offset + nth % each * length
        piece, skipped = np.arange(len(length)), np.zeros(len(length), np.int64)
        if not len(self.open):
            return piece, skipped, length, window, offset
        range_of = np.maximum(np.searchsorted(self.open[:, 0], window, "right") - 1, 0)
        open_first, n, filled = self.open[range_of].T
        loose = (open_first <= window) & (window < open_first + n)
        done = [(piece[~loose], skipped[~loose], length[~loose], window[~loose], offset[~loose])]
        at = (self.starts[range_of] + (window - open_first) * filled + offset)[loose]
        piece, skipped, length = piece[loose], skipped[loose], length[loose]
        while len(piece):
            number, start, end = self._joined(at)
            part = np.minimum(length, end - at)
            done.append((piece, skipped, part, self.windows + number, at - start))
            more = part < length
            piece, skipped, length, at = piece[more], (skipped + part)[more], (length - part)[more], end[more]
        return tuple(map(np.concatenate, zip(*done)))


def best_fit_windows(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the tokens of every row of ``docs`` (doc_id, text) into windows.

    A document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. ``ranks_path`` names a file of byte-level BPE ranks that
    every executor can read. Returns one row per piece of a document: doc_id,
    start (tokens before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset. Windows are
    full or as long as a power of two. Equal rows take separate places, and an
    empty table stays empty.
    """
    path = scratch_path(docs.sparkSession, "window-tokens")
    tokens = token_pieces(docs, ranks_path, capacity, end_id).select(
        F.monotonically_increasing_id().alias("row"), "*", F.crc32("ids").alias("ids_crc32")
    )
    tokens.write.option("compression", "zstd").parquet(path)
    tokens = docs.sparkSession.read.schema(tokens.schema).parquet(path)
    counts = {r["length"]: r["count"] for r in tokens.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch["length"].to_numpy().astype(np.int64)
            piece, skipped, length, window, offset = plan.place(whole, batch["rank"].to_numpy())
            cut = pa.array(length < whole[piece])
            rows = batch.take(pa.array(piece))
            start = pa.array(rows["start"].to_numpy() + skipped)
            yield pa.RecordBatch.from_arrays(
                [rows["row"], rows["doc_id"], start, *map(pa.array, (length, skipped)), cut]
                + [rows["ids_crc32"], rows["doc_tokens"], *map(pa.array, (window, offset))],
                names=columns,
            )

    columns = "row doc_id start length skipped cut ids_crc32 doc_tokens sequence_id offset".split()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    types = ["bigint", id_type, "bigint", "bigint", "bigint", "boolean", "bigint", "bigint", "bigint", "bigint"]
    rows = tokens.select("row", "doc_id", "start", "length", "doc_tokens", "ids_crc32")
    placed = stored(
        ranked(rows, ["row"], max(counts.values(), default=0)).mapInArrow(place, ", ".join(map(" ".join, zip(columns, types)))),
        "window-places",
    )
    # Stored apart, so that Spark knows how few there are when it joins them.
    parts = stored(placed.where("cut").drop("ids_crc32"), "cut-pieces")
    ids = F.substring("ids", (4 * F.col("skipped") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    result = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    parts = parts.join(tokens.select("row", "ids"), "row").withColumn("ids_crc32", F.crc32(ids))
    return placed.where("not cut").select(*result).union(parts.select(*result))


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into windows of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return best_fit_windows(read_table(spark, data_dir, "documents"), ranks)
