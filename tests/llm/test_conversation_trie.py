"""The trie against a plain version that visits every beginning of every conversation. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlink.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, id string"


def brute_force(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    out = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node],
                 saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def branching(seed, n, longest):
    rng = random.Random(seed)
    convs = {}
    for c in range(n):
        start = rng.choice(list(convs.values())) if convs and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["a b", "", "c", "long " * 40])) for _ in range(rng.randrange(longest))]
        convs[c * 40000] = (start[:rng.randrange(len(start) + 1)] + own)[:longest]
    return convs


@pytest.mark.parametrize("n, longest, slice_turns", [(60, 6, 1024), (40, 100, 7), (25, 620, 100)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, n, longest, slice_turns):
    monkeypatch.setattr(conversation_trie, "SLICE_TURNS", slice_turns)
    convs = branching(n, n, longest)
    rows = [(c, t, role, text, "clash") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    every = spark.createDataFrame([(c,) for c in [*convs, *convs]], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), every).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(convs)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, "x", ""), (1, 0, "user", None, ""), (1, 0, "user", None, ""), (None, 0, "user", "y", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    plain = {1: [("", "x"), ("user", ""), ("user", "")]}
    assert {tuple(r) for r in conversation_trie.prefix_trie(turns).collect()} == brute_force(plain)
    assert conversation_trie.prefix_trie(turns.limit(0)).collect() == []
