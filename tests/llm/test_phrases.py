"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickscope.llm import phrases as P


def plain_collocations(rows, least, top):
    counts, words_in = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, lowered = lang or "und", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        long = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q in long for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i : i + k]]}
        scored = []
        for p in long - inside:
            a, n = f[p], words_in[lang]
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return result


def made_up_texts():
    """Texts of few words, with one very common pair and repeated passages."""
    draw = random.Random(6)
    letters = ["a", "B", "c", "é", "\x01", "1-2", "ß", "Dd", "x" * 50]
    for i in range(400):
        words = draw.choices(letters, k=draw.randrange(60))
        for at in range(0, len(words), 4):
            words[at : at + 2] = ["very", "Common"]
        text = "".join(w + draw.choice([" ", " ", " ", "\t ", ". ", "\n", "!"]) for w in words)
        yield draw.choice(["en", "de", None]), text + "one two three four five six" * (i % 3)
    yield from [("en", None), ("fr", ""), ("fr", " \t\n"), ("en", "one two"), (None, "…")]


@pytest.mark.parametrize("range_bytes", [10**9, 3000, 200])
def test_collocations_match_plain_counts(spark, range_bytes):
    rows = list(made_up_texts())
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "lang string, text string, phrase string")
    want = plain_collocations(rows, least=10, top=40)
    assert len(want) > 100
    assert sorted(map(tuple, P.collocations(docs, 10, 40, range_bytes).collect())) == sorted(want)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    want = plain_collocations([(r.lang, r.text) for r in odd_docs.collect()], least=3, top=2000)
    assert sorted(map(tuple, P.collocations(odd_docs, 3).collect())) == sorted(want)
    assert P.collocations(no_docs).count() == 0
