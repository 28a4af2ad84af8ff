"""Operators on single texts and passages, against brute force over small made-up documents."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlink.llm import decontamination, fm_index, line_dedup, mixing, sentence_dedup, token_counts

DOCS = "doc_id long, text string, source string, n_units int, size string"


def documents(spark, texts, sources=("a",)):
    # n_units and size stand for columns that clash with names the operators use.
    return spark.createDataFrame([(i, t, sources[i % len(sources)], -1, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, tokenizer_file):
    rng = random.Random(1)
    common = [chr(c) for c in range(0x250)] + list("‐–—‘’“”…‧€") + [" ", " ", "\n", "'s", "12"]
    texts = ["", None, "  a  b\n\n c ", "x" * 200_000, "a<|endoftext|>b <|endoftext|>", "日本語 ٣ नमस्ते 🙂", "  　x\x1c\x85y"]
    texts += ["".join(rng.choices(common, k=60)) for _ in range(400)]
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts), tokenizer_file, 20).collect()}
    library = Tokenizer.from_file(tokenizer_file)
    for i, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 20), t


def brute_leaks(text, items, size):
    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = word(text), set(), set()
    for item, t in items:
        w = word(t)
        for k in range(max(len(w) - size, 0) + 1 if w else 0):
            phrase = w[k:k + size]
            for at in range(len(own) - len(phrase) + 1):
                if own[at:at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_leaks_equal_brute_force(spark, block_bytes):
    rng = random.Random(2)
    make = lambda n: "".join(rng.choice(["Aa", "b", "é", "9", "c"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    texts = [None, "", "...", "b", "aa b aa b aa b"] + [make(rng.randrange(60)) for _ in range(120)]
    items = [(10, make(9)), (9, make(5)), (9, make(3)), (3, ""), (4, None), (5, "aa b aa b aa b"), (6, make(12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).repartition(3)
    found = decontamination.find_leaks(docs, benchmark, size=4, block_bytes=block_bytes)
    for r in found.collect():
        x = r.leaks
        assert (x.n_words, x.n_hit, x["items"]) == brute_leaks(r.text, items, 4), r.text
    cut = decontamination.remove_leaks(docs, benchmark, size=4, block_bytes=block_bytes)
    assert cut.columns == docs.columns
    for r in found.join(cut.select("doc_id", F.col("text").alias("cut")), "doc_id").collect():
        assert r.cut == r.text if not r.leaks.n_hit else len(decontamination.words(r.cut.encode())) <= r.leaks.n_words
        if r.leaks.n_hit:
            gone = "".join(r.text.encode()[s.start:s.stop].decode() for s in r.leaks.spans)
            assert len(gone) + len(r.cut) == len(r.text)


def test_leaks_without_benchmark_items(spark):
    docs = documents(spark, ["a b", None])
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [(r.leaks.n_words, r.leaks.n_hit) for r in decontamination.find_leaks(docs, empty).collect()] == [(2, 0), (0, 0)]


def test_fm_index_finds_every_occurrence():
    import numpy as np
    rng = np.random.default_rng(3)
    text = rng.integers(1, 5, 700)
    index = fm_index.FMIndex(text, 5)
    phrases = np.array([[a, b, c] for a in range(1, 5) for b in range(1, 5) for c in range(1, 5)])
    for phrase, begin, end in zip(phrases, *index.search(phrases)):
        at = sorted(index.locate(np.arange(begin, end)))
        assert at == [i for i in range(698) if (text[i:i + 3] == phrase).all()]


def brute_repeats(texts, units, runs):
    """Kept texts: a unit goes if a run over it has an earlier occurrence by (document, position)."""
    seen, out = set(), []
    for text in texts:
        gone = set()
        for run, a, b in runs(text or ""):
            gone |= set(range(a, b)) if run in seen else set()
            seen.add(run)
        out.append(text and "".join(u for k, u in enumerate(units(text)) if k not in gone))
    return out


def every_run(units, least, words):
    """All runs of enough non-blank units and words, or else the whole text, as brute_repeats takes them."""
    def runs(text):
        own = [(k, " ".join(u.split())) for k, u in enumerate(units(text)) if u.strip()]
        found = [(tuple(u for _, u in own[a:b]), own[a][0], own[b - 1][0] + 1)
                 for a in range(len(own)) for b in range(a + least, len(own) + 1)
                 if sum(len(u.split()) for _, u in own[a:b]) >= words]
        return found or [(tuple(u for _, u in own), 0, len(units(text)))] * bool(own)

    return runs


@pytest.mark.parametrize("dedup, units, runs, mark", [
    (line_dedup.dedup_lines, line_dedup.split_lines, every_run(line_dedup.split_lines, 3, 0), "\n"),
    (sentence_dedup.dedup_sentences, sentence_dedup.split_sentences, every_run(sentence_dedup.split_sentences, 2, 12), ". "),
    (line_dedup.dedup_lines, line_dedup.split_lines, line_dedup.windows, "\n"),
    (lambda d: sentence_dedup.dedup_sentences(d, words=4), sentence_dedup.split_sentences,
     lambda t: sentence_dedup.spans(t, words=4), ". ")])
def test_repeated_passages_equal_brute_force(spark, dedup, units, runs, mark):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choice(["one two", "three", "four five six", "", "seven"]) + mark for _ in range(n))
    texts = [None, "", "\n\n\n\n", "one two", make(6) * 3] + [make(rng.randrange(12)) for _ in range(80)]
    texts += texts[10:20] + ["x" + mark] * 30
    docs = documents(spark, texts).repartition(5)
    out = dedup(docs)
    assert out.columns == ["doc_id", "text", "source", "size", "n_units", "n_removed"]
    got = {r.doc_id: r.text for r in out.collect()}
    assert [got[i] for i in range(len(texts))] == brute_repeats(texts, units, runs)
    assert all("".join(units(t)) == t for t in texts if t)


def test_copies_go_up_to_their_last_sentence_or_line(spark):
    long = "One two three four five six. Seven eight nine ten eleven twelve. The end."
    for dedup, text in [(sentence_dedup.dedup_sentences, long), (sentence_dedup.dedup_sentences, "Just one sentence."),
                        (line_dedup.dedup_lines, "a first line\nand a second\n"), (line_dedup.dedup_lines, "one line")]:
        kept = {r.doc_id: r.text for r in dedup(documents(spark, [text, text, "Something else."])).collect()}
        assert kept == {0: text, 1: "", 2: "Something else."}


def test_rows_without_an_id_and_empty_tables_keep_their_texts(spark):
    same = "a b\nc d\ne f\n"
    docs = spark.createDataFrame([(None, same), (1, same), (1, same), (2, same)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in line_dedup.dedup_lines(docs).collect())
    assert kept == [(0, same), (1, same), (1, same), (2, "")]
    assert line_dedup.dedup_lines(docs.limit(0)).count() == sentence_dedup.dedup_sentences(docs.limit(0)).count() == 0


def brute_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out, stop at the limit, and share the excess again until nothing is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, rest, target = set(order), share * sum(sizes.values()), {}
    while left:
        level = rest / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * level >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in left}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(target[s] for s in full)
        left -= full
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\x0b "] + [" ".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(1, 40))) for _ in range(4000)]
    docs = documents(spark, texts, ("a", "b", None, "a", "é", "Z", "a"))
    mixed = mixing.mix_sources(docs)
    rows = mixed.orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    assert rows == mixing.mix_sources(docs.repartition(7)).orderBy("doc_id").collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        assert 0 <= r.copies <= 2
    want = brute_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert taken[s] == pytest.approx(want[s], rel=0.03), s
    copies = mixing.emit_copies(mixed)
    assert copies.count() == sum(r.copies for r in rows)


def test_mix_of_nothing(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert mixing.mix_sources(docs).count() == 0
    assert [r.copies for r in mixing.mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
