"""Find stretches of a text that repeat with a period, word by word.

A run is a stretch of words in which every word equals the one a period
further on, long enough to hold the period twice, and not part of a longer
such stretch. Texts that loop (broken generators, repeated menus, copied
blocks) consist of them.

Periods are searched at dyadic scales. At block length s, a run with a period
from 2s - 1 to 4s - 2 holds a whole block that comes again one period later.
An exact convolution (a number-theoretic transform modulo a prime) of each
block with the window after it sums the squared differences at every distance;
a sum of zero is an occurrence without a mismatch. Each distance found seeds
a run, which is extended to both sides as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.tables import slices

MIN_WORDS = 12  # words in the shortest run
PRIME = 998_244_353  # 1 + 119 * 2**23, with primitive root 3
GRAM = 4  # words compared before a block is convolved
CONVOLVED = 1 << 20  # numbers transformed at once

_BASES = (123_456_789, 987_654_321)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread numbers over all 64 bits."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo the prime, n of them."""
    low, high = np.ones(1024, np.uint64), np.ones(n // 1024 + 1, np.uint64)
    for table, factor in ((low, base), (high, pow(base, 1024, PRIME))):
        done = 1
        while done < len(table):
            part = table[: len(table) - done][:done]
            table[done : 2 * done] = part * np.uint64(pow(factor, done, PRIME)) % PRIME
            done *= 2
    return (high[:, None] * low % PRIME).ravel()[:n]


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(3, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half)


def convolve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cyclic convolution of each row of ``a`` with that of ``b``, modulo the
    prime. The row length is a power of two."""
    rows, n = a.shape
    both = np.stack([a, b])
    half = n // 2
    while half:  # forward transform, leaves the numbers in bit-reversed order
        x = both.reshape(2, rows, -1, 2, half)
        first, second = x[..., 0, :], x[..., 1, :]
        both = np.stack([(first + second) % PRIME, (first + PRIME - second) * _roots(half, False) % PRIME], -2)
        half //= 2
    both = both.reshape(2, rows, n)
    product = both[0] * both[1] % PRIME * np.uint64(pow(n, -1, PRIME)) % PRIME
    half = 1
    while half < n:  # and back, from that order
        x = product.reshape(rows, -1, 2, half)
        first, second = x[..., 0, :], x[..., 1, :] * _roots(half, True) % PRIME
        product = np.stack([(first + second) % PRIME, (first + PRIME - second) % PRIME], -2)
        half *= 2
    return product.reshape(rows, n)


def recurrences(values: np.ndarray, blocks: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` values that start at ``blocks`` come again
    at a distance from ``near`` to ``far``, as pairs (block, distance)."""
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * values % PRIME, dtype=np.uint64)))
    length = far - near + size
    block, window = np.zeros((2, len(blocks), 4 * size), np.uint64)
    block[:, :size] = values[blocks[:, None] + np.arange(size - 1, -1, -1)]
    window[:, :length] = values[blocks[:, None] + np.arange(near, near + length)]
    products = convolve(block, window)[:, size - 1 : length]
    there = blocks[:, None] + np.arange(near, far + 1)
    own = squares[blocks + size] - squares[blocks]
    differences = own[:, None] + squares[there + size] - squares[there] + 2 * (PRIME - products)
    row, distance = np.nonzero(differences % PRIME == 0)
    return blocks[row], distance + near


def _next_distance(values: np.ndarray) -> np.ndarray:
    """For each word, how far on the next equal sequence of GRAM words starts."""
    n = len(values)
    grams = np.zeros(n, np.uint64)
    for i in range(min(GRAM, n)):
        grams[: n - i] = grams[: n - i] * np.uint64(0x9E3779B97F4A7C15) + values[i:]
    bits = np.uint64(n.bit_length())
    order = np.sort(_mix(grams) >> bits << bits | np.arange(n, dtype=np.uint64))
    at = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    same = order[1:] >> bits == order[:-1] >> bits
    distance = np.full(n, n)
    distance[at[:-1][same]] = np.diff(at)[same]
    return distance


class _Agreement:
    """How long two parts of a sequence agree, by hashes of prefixes."""

    def __init__(self, values: np.ndarray):
        self.hashes = []
        for base in _BASES:
            powers = _powers(base, len(values) + 1)
            sums = np.cumsum(values * powers[:-1] % PRIME, dtype=np.uint64) % PRIME
            self.hashes.append((powers, np.concatenate((np.zeros(1, np.uint64), sums))))

    def _equal(self, a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> np.ndarray:
        equal = np.ones(len(a), bool)
        for powers, sums in self.hashes:
            here = (sums[b] + PRIME - sums[a]) * powers[distance]
            equal &= here % PRIME == (sums[b + distance] + PRIME - sums[a + distance]) % PRIME
        return equal

    def reach(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Words from ``at`` on (step 1) or before it (step -1), up to
        ``most``, that equal those ``distance`` later."""
        found = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            more = found + (1 << bit)
            fits = more <= most
            to = at + step * np.where(fits, more, 0)
            found = np.where(fits & self._equal(np.minimum(at, to), np.maximum(at, to), distance), more, found)
        return found


def find_runs(codes: np.ndarray, lengths: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of the sequences that ``codes`` holds one after another, with
    ``lengths``; no code occurs in two of them. Rows are (start, length,
    period), by start, then period; starts count from the first sequence."""
    total = len(codes)
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = ends - np.repeat(lengths, lengths)
    mixed = _mix(codes)
    values = mixed % np.uint64(PRIME)
    distance_on = _next_distance(mixed)
    agreement = None
    runs: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, int, int]] = []
    covered = np.zeros(total, np.int64)  # how far a run of short period reaches from here
    size, near = 2, 1
    while 2 * near <= lengths.max(initial=0):
        far = 4 * size - 2
        blocks = np.arange(0, total - size + 1, size)
        # In a run, all word sequences of the block come again within the window.
        lonely = np.concatenate(([0], np.cumsum(distance_on > far)))
        within = np.minimum(blocks + max(size - GRAM + 1, 1), total)
        blocks = blocks[(lonely[within] == lonely[blocks]) & (blocks + near + size <= ends[blocks])]
        if len(blocks):
            agreement = agreement or _Agreement(values)
            padded = np.concatenate((values, _mix(np.arange(5 * size)) % np.uint64(PRIME)))
        step = max(1, CONVOLVED // (4 * size))
        for part in (blocks[i : i + step] for i in range(0, len(blocks), step)):
            for start, end, period in (run for run in waiting if run[2] <= size):
                np.maximum(covered[start:end], end, out=covered[start:end])
            waiting = [run for run in waiting if run[2] > size]
            part = part[covered[part] < part + near + size]
            if not len(part):
                continue
            at, period = recurrences(padded, part, size, near, far)
            # What lies in a run of shorter period has that period, not this one.
            new = (at + period + size <= ends[at]) & (covered[at] < at + period + size)
            at, period = at[new], period[new]
            left = agreement.reach(at, period, at - starts[at], -1)
            right = agreement.reach(at + size, period, ends[at] - at - size - period, 1)
            found = np.unique(np.stack([at - left, at + size + right + period, period], 1), axis=0)
            found = found[found[:, 1] - found[:, 0] >= np.maximum(min_words, 2 * found[:, 2])]
            for start, end, period in found.tolist():
                if period < runs.get((start, end), period + 1):
                    runs[start, end] = period
                    waiting.append((start, end, period))
        size, near = 2 * size, far + 1
    rows = [(start, end - start, period) for (start, end), period in runs.items()]
    for start, length, period in rows:
        if not np.array_equal(codes[start : start + length - period], codes[start + period : start + length]):
            raise ArithmeticError("two different stretches of words have the same hash")
    return np.array(sorted(rows, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every text, and the text with one period of each left.

    Words are separated by ASCII white space. ``docs`` has doc_id and text;
    the result has doc_id, runs (start, length and period in words, by start,
    then period) and collapsed: the words that no run holds after its first
    period, joined by single spaces. A null, empty or blank text has no runs
    and collapses to an empty one. Equal rows give equal rows; an empty table
    stays empty.
    """
    schema = pa.schema(
        [
            ("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
            ("collapsed", pa.string()),
        ]
    )

    def rows_of(part: pa.RecordBatch) -> pa.RecordBatch:
        words = [(text or b"").split() for text in part["text"].to_pylist()]
        lengths = np.array([len(w) for w in words])
        names = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy()
        codes = np.repeat(np.arange(len(words)), lengths) * len(names) + names
        runs = find_runs(codes, lengths, min_words)
        firsts = np.cumsum(lengths) - lengths
        text_of = np.searchsorted(firsts, runs[:, 0], "right") - 1
        kept = np.ones(len(codes), bool)
        for start, length, period in runs.tolist():
            kept[start + period : start + length] = False
        collapsed = list(map(b" ".join, words))
        for i in np.unique(text_of).tolist():
            collapsed[i] = b" ".join(compress(words[i], kept[firsts[i] : firsts[i] + lengths[i]]))
        runs[:, 0] -= firsts[text_of]
        fields = [pa.array(column) for column in runs.T]
        offsets = np.searchsorted(text_of, np.arange(len(words) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(schema.field(0).type.value_type)))
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], lists, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", *schema.names]
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield rows_of(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {id_type}, {found}")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and
    checksums of all runs and of the collapsed text."""
    longest = F.element_at(
        F.array_sort("runs", lambda a, b: F.coalesce(*[
            F.when(x < y, -1).when(x > y, 1)
            for x, y in ((b["length"], a["length"]), (a["start"], b["start"]), (a["period"], b["period"]))
        ], F.lit(0))),
        1,
    )
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    report = periodic_runs(docs).withColumn("longest", F.when(F.size("runs") > 0, longest))
    return report.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
