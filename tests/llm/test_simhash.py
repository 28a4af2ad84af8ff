"""Near duplicates, against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerlink.llm import components, simhash


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_fingerprint(text, shingle=3):
    words = [w for w in text.encode().lower().split()]
    runs = [b" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components(spark):
    rng = random.Random(6)
    edges = [(k, k + 1) for k in range(100, 180)] + [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    edges += [(7, 7), (None, 3)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = [(a, b) for a, b in edges if a is not None and a != b]
    want = brute_components({x for e in linked for x in e}, linked)
    assert sorted(map(tuple, got)) == sorted(want.items())


def test_links_connect_all_that_are_near(spark):
    rng = np.random.default_rng(7)
    prints = {int(x) for x in rng.integers(0, 2**64, 60, dtype=np.uint64)}
    for x in list(prints):  # chains and clusters around each
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, 4), replace=False):
                x ^= 1 << int(bit)
            prints.add(x)
    prints = sorted(prints)
    rows = [((p + 2**63) % 2**64 - 2**63, k) for k, p in enumerate(prints)]
    found = simhash.find_links(spark.createDataFrame(rows, "fingerprint long, id long"), 2).collect()
    near = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2}
    assert all((max(e), min(e)) in near for e in found)
    assert brute_components(range(len(prints)), found) == brute_components(range(len(prints)), near)


def test_documents_against_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcé", k=3))
    texts = [None, "", " \n", "One", "one two", "ONE\ttwo"]
    for _ in range(12):
        base = [word() for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(6):
            base[rng.randrange(400)] = word()
            texts.append("  ".join(base))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "x")],
                                 "doc_id long, text string, fingerprint string").repartition(3)
    prints = [brute_fingerprint(t or "") for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = brute_components(range(len(texts)), near)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], want[i]) for i in want}
    assert len(set(want.values())) < len(texts) - 20
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*want.values(), None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert kept.filter(F.col("doc_id").isNull()).count() == 1
