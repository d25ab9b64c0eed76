"""Periodic runs against a search that tries every period."""

import random

import numpy as np

from clickscope.llm import periodic_runs as P


def plain_runs(words, min_words=12):
    """Every maximal stretch with each period, the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(min_words, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in dropped]


def test_runs_match_every_period_tried():
    draw = random.Random(4)
    sequences = [[i // 40 % 2 for i in range(400)], [0] * 300, [bin(i).count("1") % 2 for i in range(512)]]
    for _ in range(600):
        letters, length = draw.choice([1, 2, 3, 50]), draw.choice([0, 1, 11, 12, 13, 60, 300])
        words = [draw.randrange(letters) for _ in range(length)]
        for _ in range(draw.randrange(3) if words else 0):
            start, period = draw.randrange(len(words)), draw.randint(1, len(words) // 3 + 1)
            for i in range(start + period, draw.randint(start, len(words))):
                words[i] = words[i - period]
        sequences.append(words)
    codes = np.array([1000 * k + word for k, words in enumerate(sequences) for word in words])
    firsts = np.cumsum([0] + [len(words) for words in sequences])
    want = [(s + first, n, p) for first, words in zip(firsts, sequences) for s, n, p in plain_runs(words)]
    assert len(want) > 300
    assert list(map(tuple, P.find_runs(codes, np.diff(firsts)).tolist())) == want


def test_convolution_is_exact():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, P.PRIME, (2, 3, 16), np.uint64)
    for x, y, got in zip(a.tolist(), b.tolist(), P.convolve(a, b).tolist()):
        assert got == [sum(x[j] * y[(i - j) % 16] for j in range(16)) % P.PRIME for i in range(16)]


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = P.periodic_runs(odd_docs).collect()
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    want = []
    for doc_id, text in texts:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else []
        want.append((doc_id, runs, " ".join(collapse(words, runs))))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows) == sorted(want)
    assert any(runs for _, runs, _ in want)
    report = P.run_report(no_docs)
    assert report.count() == 0 and len(report.columns) == 8
    long = spark.createDataFrame([(1, "x y z " * 200_000)], "doc_id bigint, text string")
    assert [tuple(r) for r in P.run_report(long).select("n_runs", "length", "period").collect()] == [(1, 600_000, 3)]
