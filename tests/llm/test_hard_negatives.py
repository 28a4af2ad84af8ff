"""Hard negatives against a search over all pairs."""

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import hard_negatives


def brute_force(rows, asks, k=5):
    good = {i: (label, [floor(256 * float(x)) for x in v]) for i, label, v in rows
            if label is not None and v and all(x is not None and isfinite(x) for x in v)}
    out = set()
    for a, (label, own) in good.items():
        if asks(a):
            score = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in good.items() if i != a and len(v) == len(own)}
            ranked = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in ranked if good[i][0] == label][:k]:
                near = [i for i in ranked if good[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
                out |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(near[:k])}
    return out


def vectors(n, size, labels, seed=3):
    """Rows around a few centres, some of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    values = np.round(centres[rng.integers(0, 5, n)] + 0.3 * rng.normal(size=(n, size)), 1).astype(np.float32)
    values[n // 2:n // 2 + 20] = values[0]
    return [(i, int(rng.choice(labels)), v.tolist()) for i, v in enumerate(values)]


@pytest.mark.parametrize("size, labels, shard", [(4, [0, 0, 0, 1], 16384), (16, [0, 1, 2], 60), (3, [7], 50)])
def test_equal_to_all_pairs(spark, monkeypatch, size, labels, shard):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = vectors(300, size, labels)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("clash"))
    found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows, lambda i: i % 5 == 0)


def test_lists_are_left_early():
    """Where one row stands out, an anchor needn't read the lists to their ends."""
    points = np.zeros((5000, 3), np.int64)
    points[:, 0] = np.arange(5000)
    lists = hard_negatives.Lists(points, np.arange(5000), np.zeros(5000, np.int64))
    read = [len(rows) for rows, _, bound in lists.read(np.array([2, -1, 0])) if bound >= 2 * 4990]
    assert sum(read) < 100


def test_odd_rows_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 0.0]), (3, 2, [nan, 1.0]), (4, None, [1.0, 0.0]), (5, 2, None),
            (6, 2, [None, 1.0]), (7, 2, [inf, 0.0]), (8, 2, [1.0]), (9, 3, []), (10, 1, [-1.0, -1.0]), (11, 2, [-0.9, -0.9])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = hard_negatives.mine(table.union(table), F.lit(True)).collect()
    assert {tuple(r) for r in found} == brute_force(rows, lambda i: True) and len(found) == len(set(found)) > 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).collect() == []
