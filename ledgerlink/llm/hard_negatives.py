"""Mine hard negatives: rows of another label that score almost as high as an anchor's best matches.

Scores are inner products. They are searched with Fagin's threshold algorithm:
for every dimension, the rows of a shard are listed by their component. An anchor
reads all lists at once, from the end that its own component's sign favours, and
scores each row it meets in full. What the lists have reached bounds the scores
of all rows not met yet. The anchor stops once that bound is below the last place
of each of its windows, or below the window itself.

Rows are dealt out into shards of limited size and anchors into blocks, whatever
their labels, so a label with most of the rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.frames import stored

SHARD_ROWS, BLOCK_ANCHORS = 16384, 16384

#: Places that an anchor reads of each list at first; each further step doubles them.
FIRST_STEP = 16


class Lists:
    """The rows of a shard, listed by each of their components."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.points, self.ids, self.labels = points, ids, labels
        self.order = np.argsort(points, axis=0, kind="stable")

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows as the lists give them, their scores, and a bound for the scores of all others."""
        n, each = len(self.ids), np.arange(len(anchor))
        seen, done, step = np.zeros(n, bool), 0, FIRST_STEP
        while done < n:
            end = min(n, done + step)
            place = np.arange(done, end)[:, None]
            met = self.order[np.where(anchor > 0, n - 1 - place, place), each]
            fresh = np.unique(met[~seen[met]])
            seen[fresh] = True
            bound = int(self.points[met[-1], each] @ anchor) if end < n else -np.inf
            yield fresh, self.points[fresh] @ anchor, bound
            done, step = end, 2 * step

    def best(self, anchor: np.ndarray, own: int, label: int, windows: list[tuple[float, float]], same: bool,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score) its k best (scores, ids) of the same label, or of others."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        for rows, scores, bound in self.read(anchor):
            good = ((self.labels[rows] == label) == same) & (self.ids[rows] != own)
            rows, scores = self.ids[rows[good]], scores[good]
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                s, i = np.concatenate([found[w][0], scores[inside]]), np.concatenate([found[w][1], rows[inside]])
                first = np.lexsort((i, -s))[:k]
                found[w] = s[first], i[first]
            # Rows that tie with a last place could still have a smaller id, so the bound must be below it.
            if all(bound < (max(low, s[-1]) if len(s) == k else low) for (low, _), (s, _) in zip(windows, found)):
                break
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _search(rows: DataFrame, anchors: DataFrame, shards: int, blocks: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, low, high, score, id): the ``k`` best rows in each window of each anchor."""
    deal = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("id", "label", "vector", "length", deal(shards, 1).alias("shard"), each(blocks).alias("block"))
    # New columns, since Spark can't tell those of one table apart on the two sides.
    asked = anchors.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "length", "windows")],
                           deal(blocks, 2).alias("block"), each(shards).alias("shard"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: tuple[list, ...] = ([], [], [], [], [])
        if shard.num_rows and block.num_rows:
            lists = Lists(_matrix(shard), shard.column("id").to_numpy(), shard.column("label").to_numpy())
            for own, label, vector, windows in zip(block.column("id").to_pylist(), block.column("label").to_pylist(),
                                                   _matrix(block), block.column("windows").to_pylist()):
                spans = [(w["low"], w["high"]) for w in windows]
                for (low, high), (scores, ids) in zip(spans, lists.best(vector, own, label, spans, same, k)):
                    for column, values in zip(out, ([own] * len(ids), [low] * len(ids), [high] * len(ids), scores.tolist(),
                                                    ids.tolist())):
                        column += values
        return pa.table([pa.array(c, pa.int64()) for c in out], ["anchor_id", "low", "high", "score", "id"])

    key = ["length", "shard", "block"]
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search, "anchor_id long, low long, high long, score long, id long")
    place = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, units: int = 256, positives: int = 5, negatives: int = 5,
         closest: int = 80, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` highest-scoring other rows of its label. To each belong the
    ``negatives`` highest-scoring rows of other labels that score no more than it, and at least ``closest`` percent of it.

    Components are rounded down to whole multiples of 1/``units``, and scores are inner products of those whole
    numbers, which must fit into 64 bits; ties go to the smaller id. Rows without an id or a label, without
    components, or with a null or non-finite one take no part; rows that share an id count once, with the least label
    and vector. Vectors meet only others of their length. A positive that scores below zero has no negatives.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    raw = F.col(vector_col).cast("array<double>")
    rows = stored(
        vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(raw) > 0) & F.forall(raw, finite))
        .select(F.col(id_col).cast("long").alias("id"), is_anchor.alias("asks"), F.col(label_col).cast("long").alias("label"),
                F.transform(raw, lambda x: F.floor(x * units).cast("long")).alias("vector"))
        .groupBy("id").agg(F.max("asks").alias("asks"), F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "asks", "row.*", F.size("row.vector").alias("length")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, ceil(total / SHARD_ROWS)), max(1, ceil(asking / BLOCK_ANCHORS))

    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    anchors = rows.filter("asks").drop("asks")
    everything = F.array(window(F.lit(-2**63), F.lit(2**63 - 1)))
    good = stored(_search(rows, anchors.withColumn("windows", everything), shards, blocks, True, positives)
                  .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
                  .withColumn("low", F.ceil(F.col("positive_score") * closest / 100)).filter("positive_score >= 0"))
    windows = good.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set(window(F.col("low"), F.col("positive_score"))).alias("windows"))
    near = _search(rows, anchors.join(windows, "id"), shards, blocks, False, negatives)
    return (good.join(near.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
                                  F.col("score").alias("negative_score")), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
