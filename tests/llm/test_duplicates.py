"""Line dedup, near-duplicates and fingerprints against brute force."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickscope.llm import fingerprints, line_dedup, near_dup
from tests.llm.conftest import shingles


def _expected_lines(rows, min_docs):
    def key(line):
        bare = line.strip(" \t\n\x0b\x0c\r")
        return bare.translate({i: i + 32 for i in range(65, 91)}) if len(bare) >= 40 else None

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    del holders[None]
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found)


@pytest.mark.parametrize("min_docs,fan_in", [(2, 2), (4, 3)])
def test_lines_match_brute_force(odd_docs, min_docs, fan_in):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    kept = line_dedup.dedup_lines(odd_docs, min_docs=min_docs, fan_in=fan_in)
    assert kept.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    got = kept.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got)) == _expected_lines(rows, min_docs)


def _components(rows):
    """Smallest reachable id, comparing every pair."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    got = near_dup.near_duplicates(odd_docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(rows)


def test_large_nodes_keep_all_links(spark, monkeypatch):
    """Edited copies of one text, many around the threshold, in nodes that are
    too large to compare at once."""
    monkeypatch.setattr(near_dup, "NODE_DOCS", 16)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(90):
        words = base[:]
        for _ in range(draw.randrange(7)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        rows.append((doc_id, " ".join(words)))
    got = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(rows)


def test_pairs_that_share_a_common_passage_are_linked(spark, monkeypatch):
    """Pairs of near copies that all hold one passage, which brings them to
    large nodes where most are alone further down."""
    monkeypatch.setattr(near_dup, "NODE_DOCS", 64)
    passage, rows = [f"p{i}" for i in range(14)], []
    for pair in range(2500):
        own = [f"w{pair}x{i}" for i in range(86)]
        for copy in range(2):
            rows.append((2 * pair + copy, " ".join(passage + own + [f"e{pair}y{copy}z{i}" for i in range(14)])))
    a, b = (shingles(text) for _, text in rows[:2])
    assert 0.75 < len(a & b) / len(a | b) < 0.8
    got = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {doc_id: doc_id - doc_id % 2 for doc_id, _ in rows}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a bigint, b bigint")
    found = {r.doc_id: r.component for r in near_dup.components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_fingerprints_estimate_likeness(spark, odd_docs):
    draw = random.Random(4)
    rows = []
    for i in range(60):
        words = [f"w{draw.randrange(5000)}" for _ in range(300)]
        cut = draw.randrange(300)
        rows.append((" ".join(words), " ".join(words[:cut] + [f"v{k}" for k in range(300 - cut)])))
    df = spark.createDataFrame(rows, "a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    errors = []
    for a, b, estimate in df.select("a", "b", near).collect():
        x, y = shingles(a), shingles(b)
        errors.append(estimate - len(x & y) / len(x | y))
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.03

    prints = odd_docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    by_id = {r.doc_id: r.f for r in prints}
    assert by_id[0] == by_id[1] == by_id[2] == "" and by_id[4] == by_id[5] == by_id[6] != by_id[7]
    assert all(len(f) == 256 for i, f in by_id.items() if i > 2)


def test_edited_texts_take_from_the_next_smaller_id(spark):
    docs = spark.createDataFrame([(1, "abc"), (5, "ßéxyz!"), (9, None), (12, "123456789")], "doc_id bigint, text string")
    next_ids = fingerprints.next_documents(docs)
    assert {r.doc_id: r.next_id for r in next_ids.collect()} == {12: 9, 9: 5, 5: 1, 1: 12}
    edited = {r.doc_id: r.edited for r in fingerprints.edited_texts(docs, next_ids).collect()}
    assert edited == {12: "123456", 9: "", 5: "ßéxyab", 1: "ab1"}


def test_empty_tables(no_docs):
    assert line_dedup.dedup_lines(no_docs).count() == 0
    assert near_dup.near_duplicates(no_docs).count() == 0
    assert fingerprints.next_documents(no_docs).count() == 0
