"""Vector search against all pairs, URL lists against a day-by-day look, the classifier chain on held-out rows."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import toxicity, url_lists, vector_search


def test_top_k_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = random.Random(10)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(4)]) for i in range(800)]
    rows += [(i, [0.5, 0.5, -0.25, 0.0]) for i in range(800, 1200)]  # ties
    odd = [(2000, None), (2010, []), (2020, [1.0, None, 1.0, 1.0]), (2030, [math.nan] * 4), (2040, [math.inf] * 4),
           (None, [1.0] * 4), (2050, [1.0]), (0, rows[0][1])]
    vectors = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, score int")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    got = {}
    for r in vector_search.top_k(vectors, F.col("vec_id") % 10 == 0, 5, 256).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    asked = [i for i in whole if i % 10 == 0]
    assert set(got) == set(asked)
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got[q]) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert vector_search.top_k(vectors.limit(0), F.lit(True), 5, 256).count() == 0


def test_captures_meet_the_lists_of_their_day(spark):
    rng = random.Random(11)
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(n)
    names = ["a.com", "x.a.com", "y.x.a.com", "b.org", "com"]
    entries = [(rng.choice("PQ"), rng.choice(names).upper(), day(rng.randrange(100)), rng.random() < 0.6) for _ in range(60)]
    entries += [(None, "a.com", day(1), True), ("P", None, day(1), True), ("P", "a.com", None, True)]
    urls = [f"http://{h}/p?q=1" for h in names + ["Y.x.A.com.", "c.net"]] + [None, "", "no url", "http://"]
    captures = [(k, rng.choice(urls), day(rng.randrange(120)) if k % 20 else None) for k in range(300)] + [(None, urls[0], day(50))]
    got = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched date"),
                                   spark.createDataFrame(entries, "list string, domain string, day date, listed boolean"),
                                   "page_id", "url", "fetched").collect()
    state = {}
    for name, domain, since, listed in entries:
        if None not in (name, domain, since):
            state.setdefault((name, domain.lower()), {}).setdefault(since, []).append(listed)
    assert len(got) == len(captures)
    for r in got:
        host = (r.url or "").partition("://")[2].partition("/")[0].lower().rstrip(".")
        want = set()
        for (name, domain), days in state.items():
            past = [d for d in days if r.fetched and d <= r.fetched]
            if host and (host == domain or host.endswith("." + domain)) and past and any(days[max(past)]):
                want.add(name)
        assert (r.lists, r.allowed) == (sorted(want), not want), r


def test_hosts_of_urls_that_strict_parsers_refuse(spark):
    # Made-up URLs.
    hosts = {"http://my_site.a.com/p": "my_site.a.com", "http://bücher.a.com/x": "bücher.a.com", "http://a.com/a|b": "a.com",
             "http://a.com/a b": "a.com", "https://a.com/100%": "a.com", "HTTP://u:p@A.com.:80?q=//b.org": "a.com",
             " http://a.com#x@b.org": "a.com", "http://a.com\\@b.org/": "a.com", "http://[::1]:80/": "[::1]",
             "a.com/p": None, "mailto:x@a.com": None, "/p//a.com": None, "http:///p": None, None: None}
    rows = spark.createDataFrame([(u,) for u in hosts], "url string").select("url", url_lists.domains(F.col("url")).alias("d"))
    assert {r.url: r.d[0] if r.d else None for r in rows.collect()} == hosts
    day = datetime.date(2024, 1, 1)
    captures = spark.createDataFrame([(1, "http://x_y.a.com/a|b", day)], "page_id long, url string, fetched date")
    entries = spark.createDataFrame([("P", "a.com", day, True)], "list string, domain string, day date, listed boolean")
    assert not url_lists.judge_captures(captures, entries, "page_id", "url", "fetched").first().allowed


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(12)
    rows = []
    for i in range(1500):  # made-up words; one in four texts has an insult of this test's own language
        words = ["w%d" % rng.randrange(300) for _ in range(rng.randrange(20, 60))]
        toxic, good = int(rng.random() < 0.25), int(rng.random() < 0.7)
        words += ["zarg" + rng.choice(["ul", "ith", "o"])] * toxic + ["$$ | $$"] * (9 * (1 - good))
        rng.shuffle(words)
        rows.append((i, " ".join(words), good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_chain_on_held_out_documents(spark, labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.filter("doc_id < 900").drop("text")
    chain = toxicity.train(docs, labels, ["quality", "toxic"])
    rest = toxicity.predict(labelled.filter("doc_id >= 900"), chain, ["quality", "toxic"]).collect()
    for c in ("quality", "toxic"):
        assert sum((r.predicted[c] > 0.5) == bool(r[c]) for r in rest) > 0.97 * len(rest), c
    again = toxicity.train(docs.repartition(5), labels.repartition(3), ["quality", "toxic"])
    assert all((a == b).all() for a, b in zip(chain.weights, again.weights))


def test_chain_without_labels_or_texts(spark, labelled):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    chain = toxicity.train(docs, labelled.drop("text").limit(0), ["quality", "toxic"])
    assert toxicity.predict(docs, chain, ["quality", "toxic"]).filter("predicted.toxic > 0.5").count() == 0
    assert toxicity.predict(docs.limit(0), chain, ["quality", "toxic"]).count() == 0
