"""Best-fit windows against plain best fit, and back to the tokenizer's ids."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscope.llm import best_fit as B

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]


def plain_best_fit(lengths, capacity):
    """One piece at a time into the fullest window that still has room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return Counter(capacity - room for room in rooms)


@pytest.mark.parametrize("pieces,longest", [(0, 1), (1, 64), (40, 64), (800, 64), (800, 20), (500, 3)])
def test_plan_equals_plain_best_fit(pieces, longest):
    lengths = np.random.default_rng(pieces + longest).integers(1, longest + 1, pieces).tolist()
    places, still_open = B.best_fit_decreasing(Counter(lengths), 64)
    filled, held = Counter(), Counter()
    for (length, first_rank, each, first, offset), (after, next_rank, *_) in zip(places.tolist(), [*places.tolist()[1:], [0, 0]]):
        last = next_rank if after == length else Counter(lengths)[length]
        held[length] += last - first_rank
        for nth in range(last - first_rank):
            filled[first + nth // each] += length
    assert held == Counter(lengths)
    assert Counter(filled.values()) == plain_best_fit(lengths, 64)
    assert sum(n for _, n, _ in still_open.tolist()) == sum(size < 64 for size in filled.values())


@pytest.mark.parametrize("lengths", [[40] * 101, [64, 33, 31, 50], [1] * 7, [32, 16, 63], [], [64] * 5])
def test_windows_are_full_or_a_power_of_two(lengths):
    counts = Counter(lengths)
    plan = B.Plan(counts, 64)
    pairs = [(length, rank) for length, n in counts.items() for rank in range(n)]
    whole, ranks = np.array(pairs, np.int64).reshape(-1, 2).T
    if not len(whole):
        return
    windows, pieces = defaultdict(list), defaultdict(list)
    for piece, skipped, length, window, offset in zip(*(x.tolist() for x in plan.place(whole, ranks))):
        windows[window].append((offset, length))
        pieces[piece].append((skipped, length))
    for parts in windows.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0
    for piece, parts in pieces.items():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [skipped for skipped, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] == whole[piece]


def test_windows_hold_the_tokenizer_s_ids(spark, odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    ranks = f"{TOKENIZER_DIR}/byte_bpe_50k.tiktoken"
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in odd_docs.collect()}
    windows, found = defaultdict(int), defaultdict(int)
    for row in B.best_fit_windows(odd_docs, ranks).collect():
        part = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert row.ids_crc32 == zlib.crc32(part.tobytes()) and row.doc_tokens == len(ids[row.doc_id])
        windows[row.sequence_id] += row.length
        found[row.doc_id] += row.length
    copies = Counter(r.doc_id for r in odd_docs.collect())
    assert found == {i: copies[i] * len(x) for i, x in ids.items()}
    assert all(size == 1024 or size & (size - 1) == 0 for size in windows.values())
    assert B.best_fit_windows(no_docs, ranks).count() == 0
