"""Exact search for the vectors with the highest inner products, by a k-d tree per shard.

Vectors are dealt out by their id into shards of limited size, queries into
blocks. A task gets one shard and one block and builds the shard's tree: median
splits, each node with the tight box around its vectors. A query visits nodes
best first, by the greatest inner product that their boxes allow, and hands its
current k-th score on from leaf to leaf; it ends when no box can reach that score.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_QUERIES, LEAF = 8192, 8192, 256


class Tree:
    def __init__(self, points: np.ndarray, ids: np.ndarray):
        order = np.arange(len(ids))
        self.children: list[tuple[int, int] | None] = []
        self.range: list[tuple[int, int]] = []
        low, high, first = [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            begin, end, parent = todo.pop()
            node = len(self.range)
            if parent is not None:
                self.children[parent] = (*self.children[parent], node)
            own = points[order[begin:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            first.append(int(ids[order[begin:end]].min()))
            self.range.append((begin, end))
            self.children.append(())
            if end - begin > LEAF:
                wide = int(np.argmax(high[-1] - low[-1]))
                # Equal vectors can't be told apart by any component; they are split by id, smaller ones first.
                by = own[:, wide] if high[-1][wide] > low[-1][wide] else ids[order[begin:end]]
                half = (end - begin) // 2
                order[begin:end] = order[begin:end][np.argpartition(by, half)]
                todo += [(begin, begin + half, node), (begin + half, end, node)]
        self.points, self.ids = points[order], ids[order]
        self.low, self.high, self.first = np.array(low), np.array(high), first

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the greatest inner product that the node's box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) apart from ``own``; of equal scores, the smaller ids."""
        scores, ids = np.empty(0, self.points.dtype), np.empty(0, np.int64)
        queue = [(-bounds[0], self.first[0], 0)]
        while queue:
            bound, first, node = heapq.heappop(queue)
            if len(ids) == k and (-bound, -first) < (scores[-1], -ids[-1]):
                break
            for child in self.children[node]:
                heapq.heappush(queue, (-bounds[child], self.first[child], child))
            if not self.children[node]:
                begin, end = self.range[node]
                found = self.points[begin:end] @ query
                good = self.ids[begin:end] != own
                if len(ids) == k:
                    good &= found >= scores[-1]
                scores = np.concatenate([scores, found[good]])
                ids = np.concatenate([ids, self.ids[begin:end][good]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
        return scores, ids


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def top_k(vectors: DataFrame, is_query: Column, k: int, units: int, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row, the ``k`` rows with the highest scores.

    Components are rounded down to whole multiples of 1/``units``; a score is the
    inner product of those whole numbers, so that ties are exact, and they go to
    the smaller id. A query isn't its own match. Rows without an id, without
    components, or with a null or non-finite one take no part. Rows that share an
    id count once, with the least vector. Vectors meet only others of their length.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    raw = F.col(vector_col).cast("array<double>")
    rows = (vectors.filter(F.col(id_col).isNotNull() & (F.size(raw) > 0) & F.forall(raw, finite))
            .select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
                    F.transform(raw, lambda x: F.floor(x * units).cast("long")).alias("vector"))
            .groupBy("id").agg(F.max("asks").alias("asks"), F.min("vector").alias("vector"))
            .withColumn("length", F.size("vector")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, ceil(total / SHARD_ROWS)), max(1, ceil(asking / BLOCK_QUERIES))
    deal = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("id", "vector", "length", deal(shards, 1).alias("shard"), each(blocks).alias("block"))
    asked = rows.filter("asks").select("id", "vector", "length", deal(blocks, 2).alias("block"), each(shards).alias("shard"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if shard.num_rows and block.num_rows:
            points, queries = _matrix(shard), _matrix(block)
            largest = max(int(np.abs(points).max()), int(np.abs(queries).max()))
            if largest ** 2 * points.shape[1] < 2 ** 53:  # then doubles are exact, and faster
                points, queries = points.astype(np.float64), queries.astype(np.float64)
            tree = Tree(points, shard.column("id").to_numpy())
            for own, query, bounds in zip(block.column("id").to_pylist(), queries, tree.bounds(queries)):
                scores, ids = tree.search(query, own, bounds, k)
                out["query_id"] += [own] * len(ids)
                out["vec_id"] += ids.tolist()
                out["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    key = ["length", "shard", "block"]
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
