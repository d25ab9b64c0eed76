"""Packing, mixing and vector search."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscope.llm import mixing, packing, top_k

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]


def test_pieces_hold_the_tokenizer_s_ids(spark, odd_docs):
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    # Made-up texts that hold the name of an added token.
    marked = ["one<|endoftext|>two", " <|endoftext|> \n<|endoftext|><|endoftext", "<|endoftext|>"]
    docs = odd_docs.select("doc_id", "text").dropDuplicates(["doc_id"]).union(
        spark.createDataFrame([(100 + i, text) for i, text in enumerate(marked)], "doc_id bigint, text string")
    )
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = packing.token_pieces(docs, f"{TOKENIZER_DIR}/byte_bpe_50k.tiktoken")
    got = defaultdict(list)
    for row in pieces.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(got[row.doc_id]) and row.length == len(ids) <= 1024
        assert row.piece == 0 or row.length == 1024
        got[row.doc_id] += ids
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}


def test_very_long_white_space_keeps_the_tokenizer_s_ids():
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    encoding = packing._encoding(f"{TOKENIZER_DIR}/byte_bpe_50k.tiktoken")
    spaces, lines = " " * 2_000_000, "\n" * 2_000_000
    for text in (spaces, "a" + spaces + "b", lines + "c\u3000" + " \n" * 60_000 + "<|endoftext|>" + "\t" * 60_000):
        assert packing.token_ids(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(odd_docs):
    rows = packing.packed_documents(odd_docs).collect()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 1024) + 1


def test_plans_use_every_length_exactly():
    draw = np.random.default_rng(1)
    for n in (1, 30, 5000):
        lengths = Counter(draw.integers(1, 129, n).tolist())
        plan = packing.plan_sequences(lengths, 128)
        used = Counter()
        for shape, times in plan.items():
            assert sum(shape) <= 128
            used.update({length: times * k for length, k in Counter(shape).items()})
        assert used == lengths
        assert plan.total() <= 1.02 * sum(k * v for k, v in lengths.items()) / 128 + 2


def _targets(words, weights=(5, 2, 1), volume=1.5, cap=2):
    """Share out, cut what is above the cap, share the excess again."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(words))}
    left, open_, target = volume * sum(words.values()), set(words), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * rate >= cap * words[s]}
        if not over:
            return target | {s: weight[s] * rate for s in open_}
        for s in over:
            target[s] = cap * words[s]
            left -= target[s]
        open_ -= over
    return target


def test_mix_meets_its_targets(spark):
    words = {"a": 900, "b": 5000, "c": 300, "d": 40_000}
    rows = [(i * 10 + k, " ".join(["w"] * (1 + i % 7)), s) for k, s in enumerate(words) for i in range(words[s] // 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.plan_mix(docs, block_words=500, blocks_per_shard=8)
    sources = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target, shards = Counter(), Counter(), {}, Counter()
    for row in plan.collect():
        source = sources[row.doc_id]
        size[source] += row["size"]
        taken[source] += row["size"] * len(row.shards)
        target[source] = row.target
        assert len(row.shards) <= 2
        shards.update({s: row["size"] for s in row.shards})
    want = _targets(size)
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 7 for s in want)
    assert len(shards) > 1 and max(shards.values()) < 2 * min(shards.values())
    assert sorted(map(str, plan.collect())) == sorted(
        map(str, mixing.plan_mix(docs, block_words=500, blocks_per_shard=8).collect())
    )


def test_mix_meets_its_targets_with_very_long_documents(spark):
    """Blocks that hold little besides one long document can't fill the rest."""
    rows = [(i, " ".join(["w"] * (5 if i % 20 else 450)), f"s{i % 3}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.plan_mix(docs, weights=(1,), block_words=500).join(docs, "doc_id")
    taken = plan.groupBy("source", "target").agg(F.sum(F.col("size") * F.size("shards")).alias("taken")).collect()
    assert len(taken) == 3 and all(0 <= r.target - r.taken <= 5 for r in taken), taken


def test_mix_of_odd_and_empty_tables(odd_docs, no_docs):
    plan = mixing.plan_mix(odd_docs)
    assert plan.count() == odd_docs.count()
    assert plan.where(F.col("size") * F.size("shards") > 2 * F.col("size")).count() == 0
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert mixing.plan_mix(no_docs).count() == 0
    assert packing.packed_documents(no_docs).count() == 0


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 0.2, 8).tolist()) for i in range(600)]
    rows += [(600 + i, rows[50][1]) for i in range(300)]  # many ties
    rows += [(1000, None), (1050, [0.1, None]), (1100, [float("nan")] * 8), (1150, [1e30] * 8), (1200, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(df, F.col("vec_id") % 50 == 0, shard_rows=200, block_rows=5).collect()}
    sound = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want, top = {}, 2**63 - 1
    for q in (i for i in sound if i % 50 == 0):
        score = lambda v: max(-top, min(top, sum(a * b for a, b in zip(v, sound[q]))))
        found = [(-score(v), i) for i, v in sound.items() if i != q and len(v) == len(sound[q])]
        want |= {(q, rank): (i, -minus) for rank, (minus, i) in enumerate(sorted(found)[:5], 1)}
    assert got == want
    assert top_k.top_k(df.where("false"), F.lit(True)).count() == 0


def test_checksums_follow_the_ids(spark, odd_docs):
    ranks = f"{TOKENIZER_DIR}/byte_bpe_50k.tiktoken"
    rows = packing.token_pieces(odd_docs, ranks).select("ids", F.crc32("ids").alias("crc")).collect()
    assert all(zlib.crc32(r.ids) == r.crc for r in rows)
