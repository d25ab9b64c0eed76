"""Exact search for the most similar vectors by inner product.

Vectors are dealt to random shards, and each shard gets a KD-tree: median
splits of the widest dimension, with a tight bounding box around every node.
A box bounds the inner product of a query with anything inside it, so a shard
is searched best box first until no box can beat the k-th score found so far.
Queries visit one shard first and carry the k-th score from there to all
others, which lets most of those skip most of their boxes.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.session import stored
from clickscope.sources.files import read_table

_FOUND = "query_id bigint, vec_id bigint, score bigint"
_LONG = (1 << 63) - 1


class KDTree:
    """Points sorted into a tree of boxes; node 0 is the root."""

    def __init__(self, points: np.ndarray, leaf_rows: int = 128):
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        waiting = [(0, len(points), None, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            node = len(self.spans)
            rows = points[self.order[start:end]]
            low.append(rows.min(0))
            high.append(rows.max(0))
            self.spans.append((start, end))
            self.children.append(None)
            if parent is not None:
                pair = self.children[parent] or (0, 0)
                self.children[parent] = (node, pair[1]) if side == 0 else (pair[0], node)
            width = high[-1] - low[-1]
            if end - start > leaf_rows and width.any():
                middle = (end - start) // 2
                split = np.argpartition(rows[:, width.argmax()], middle)
                self.order[start:end] = self.order[start:end][split]
                waiting += [(start, start + middle, node, 0), (start + middle, end, node, 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.points = points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have in each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(tree: KDTree, ids: np.ndarray, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, kth) -> list[tuple]:
    """Up to ``k`` best (score, id) of a tree with a score of ``kth`` or more
    (None: any), best first, ties to the smaller id."""
    best: list[tuple] = []
    boxes = [(-bounds[0], 0)]
    while boxes:
        bound, node = heapq.heappop(boxes)
        if kth is not None and -bound < kth:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(boxes, (-bounds[child], child))
            continue
        start, end = tree.spans[node]
        scores = tree.points[start:end] @ query
        if scores.dtype == object:  # may exceed a long
            scores = np.minimum(np.maximum(scores, -_LONG), _LONG)
        good = np.flatnonzero(scores >= kth) if kth is not None else np.arange(end - start)
        if len(good):
            found = [(scores[i], ids[tree.order[start + i]]) for i in good]
            best = heapq.nsmallest(k, best + [x for x in found if x[1] != own_id], key=lambda x: (-x[0], x[1]))
            if len(best) == k:
                kth = best[-1][0]
    return best


def _matrix(table: pa.Table) -> np.ndarray:
    """Integer components: floor(256 * x). Doubles hold the inner products
    exactly up to 2**53; beyond that, Python's integers take over."""
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    whole = np.floor(256 * flat.reshape(table.num_rows, -1 if len(flat) else 0))
    if whole.size and np.abs(whole).max() ** 2 * whole.shape[1] >= 2**53:
        return np.array([[int(x) for x in row] for row in whole], object)
    return whole


def _search_groups(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search the shard of each (dims, shard, block) with its queries."""

    def run(shard: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[dict] = []
        if shard.num_rows and asked.num_rows:
            points, wanted = _matrix(shard), _matrix(asked)
            if points.dtype != wanted.dtype:
                points, wanted = (np.array([[int(x) for x in row] for row in m], object) for m in (points, wanted))
            tree, ids = KDTree(points), shard["vec_id"].to_numpy()
            bounds = tree.bounds(wanted)
            for i, (own, kth) in enumerate(zip(asked["vec_id"].to_pylist(), asked["kth"].to_pylist())):
                for score, vec_id in search(tree, ids, wanted[i], own, bounds[i], k, kth):
                    rows.append({"query_id": own, "vec_id": int(vec_id), "score": int(score)})
        return pa.Table.from_pylist(
            rows, schema=pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])
        )

    key = ["dims", "shard", "block"]
    queries = queries.toDF(*queries.columns)  # both sides come from one table
    return vectors.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(run, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 4096, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the rows that are
    looked up among all others. Components count as floor(256 * x), so scores
    are whole numbers; one beyond the range of a long counts as its limit. Rows whose
    vector is null or holds a null, NaN or infinity take no part, and vectors
    are only compared with those of equal length. Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id. Queries meet shards in
    blocks of ``block_rows``, so a task holds one shard and one block.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.where("vec_id is not null and embedding is not null")
        .where(sound)
        .select("vec_id", vector.alias("vector"), F.size("embedding").alias("dims"), is_query.alias("is_query")),
        "vectors",
    )
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-asked // block_rows) or 1
    at = lambda seed, parts: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts))
    rows = rows.withColumn("shard", at(1, shards))
    queries = rows.where("is_query").withColumn("block", at(2, blocks)).drop("is_query")
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))).drop("is_query")

    # Each query first searches the shard that it lies in itself.
    near = stored(_best(_search_groups(rows, queries.withColumn("kth", F.lit(None).cast("bigint")), k), k), "first-shard")
    if shards == 1:
        return near.select("query_id", "rank", "vec_id", "score")
    kth = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"), lambda s: s != F.col("shard")))
    rest = queries.join(kth, "vec_id", "left").withColumn("shard", others)
    found = reduce(DataFrame.unionByName, [near.drop("rank"), _search_groups(rows, rest, k)])
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like each one whose id is divisible by 50."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
