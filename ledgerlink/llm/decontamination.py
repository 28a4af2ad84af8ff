"""Find and remove passages of benchmark items in training texts.

An item's phrases are its runs of ``PHRASE`` consecutive words; a shorter item is
one phrase. Every training shard (a slice of documents in a task) gets an
FM-index of its words, in which all phrases are searched together. Words outside
the benchmark's vocabulary only separate what can match, so the index holds just
the runs of known words that are long enough for a phrase.

Documents are never shuffled. The phrases go to every task in blocks of limited
size; a benchmark too large for one block is searched block by block.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.fm_index import FMIndex
from ledgerlink.llm.frames import SLICE_BYTES, give_back

PHRASE = 10

#: Benchmark text, in bytes, that is sent to the tasks at once. Its phrases take about seven times as much memory in each
#: worker, and four times that in the driver while they are built.
BLOCK_BYTES = 16 << 20

#: Digits, letters and all that is not ASCII make words; A-Z are lower-cased; the rest separates.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))
_WORD = re.compile(rb"[^ ]+")

_FOUND = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,stop:long>>>"


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Phrases:
    """The distinct phrases of benchmark items, by length, as numbers of words (from 2; 1 separates).

    For each length there is a table with a row per phrase, the items that hold
    them, phrase after phrase, and where each phrase's items begin.
    """

    def __init__(self, items: list[tuple[str | None, str]], size: int = PHRASE):
        self.number: dict[bytes, int] = {}
        self.ids = [item for item, _ in items]
        runs, owners = defaultdict(list), defaultdict(list)
        for k, (_, text) in enumerate(items):
            own = words(text.encode())
            if own:
                own = np.array([self.number.setdefault(w, len(self.number) + 2) for w in own], np.int32)
                runs[min(size, len(own))].append(np.lib.stride_tricks.sliding_window_view(own, min(size, len(own))))
                owners[min(size, len(own))].append(k)
        self.by_length = {}
        for length, own in runs.items():
            of = np.repeat(np.array(owners[length], np.int32), [len(r) for r in own])
            phrases, which = np.unique(np.concatenate(own), axis=0, return_inverse=True)
            which = which.reshape(-1)
            order = np.argsort(which, kind="stable")
            begins = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(phrases)))])
            self.by_length[length] = phrases, of[order], begins
        self.shortest = min(self.by_length, default=0)

    def find(self, texts: list[bytes]) -> list[dict]:
        """For each text its number of words, those inside phrases, their items, and the byte spans they cover."""
        number, known, ends = self.number.get, [], []
        for text in texts:
            own = words(text)
            known.append(np.fromiter((number(w, 1) for w in own), np.int64, len(own)))
            ends.append(len(own))
        out = [{"n_words": n, "n_hit": 0, "items": [], "spans": []} for n in ends]
        if not self.by_length or not any(ends):
            return out
        # A separator after each text keeps phrases inside it.
        flat = np.concatenate([x for own in known for x in (own, [1])])
        begins = np.concatenate([[0], np.cumsum(np.array(ends) + 1)])
        edge = np.flatnonzero(np.diff(np.concatenate([[False], flat != 1, [False]])))
        long = edge[1::2] - edge[::2] >= self.shortest
        runs = np.stack([edge[::2][long], edge[1::2][long] + 1], axis=1)  # with the separator behind
        if not len(runs):
            return out
        sizes = runs[:, 1] - runs[:, 0]
        place = np.arange(sizes.sum()) + np.repeat(runs[:, 0] - np.cumsum(sizes) + sizes, sizes)
        index = FMIndex(flat[place], len(self.number) + 2)
        cover, items = np.zeros(len(flat) + 1, np.int64), defaultdict(set)
        for length, (phrases, of, first) in self.by_length.items():
            begin, end = index.search(phrases)
            count = end - begin
            which = np.repeat(np.arange(len(phrases)), count)
            rows = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            at = place[index.locate(rows)]
            cover += np.bincount(at, minlength=len(cover)) - np.bincount(at + length, minlength=len(cover))
            doc = np.searchsorted(begins, at, side="right") - 1
            for pair in np.unique(doc * len(phrases) + which):
                phrase = pair % len(phrases)
                items[pair // len(phrases)].update(
                    i for k in of[first[phrase]:first[phrase + 1]] if (i := self.ids[k]) is not None)
        hit = np.cumsum(cover[:-1]) > 0
        for d in np.unique(np.searchsorted(begins, np.flatnonzero(hit), side="right") - 1):
            own = hit[begins[d]:begins[d + 1] - 1]
            edge = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
            at = [m.span() for m in _WORD.finditer(texts[d].translate(_WORD_BYTES))]
            out[d].update(n_hit=int(own.sum()), items=sorted(items[d]),
                          spans=[{"start": at[a][0], "stop": at[b - 1][1]} for a, b in zip(edge[::2], edge[1::2])])
        return out


def _finder(spark, items: list[tuple[str | None, str]], size: int):
    phrases = spark.sparkContext.broadcast(Phrases(items, size))

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        out, held, total = [], [], 0
        for text in texts.cast(pa.binary()):
            held.append(text.as_py() or b"")
            total += len(held[-1])
            if total >= SLICE_BYTES:
                out += phrases.value.find(held)
                held, total = [], 0
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
        out += phrases.value.find(held)
        give_back()
        return pa.array(out, kind)

    return find


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, limit: int):
    """The items in lists of at most about ``limit`` bytes of text."""
    held, total, any_block = [], 0, False
    for item, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).filter(
            F.col(text_col).isNotNull()).toLocalIterator():
        held.append((item, text))
        total += len(text)
        if total >= limit:
            yield held
            held, total, any_block = [], 0, True
    if held or not any_block:
        yield held


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", size: int = PHRASE, name: str = "leaks",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit, items (sorted as strings), spans (in bytes).

    Null and empty texts have no words. Items without words match nothing; an
    item's id may repeat, and passages of items without an id are found but not listed.
    """
    found: Column | None = None
    for items in _blocks(benchmark, item_col, item_text_col, block_bytes):
        more = _finder(docs.sparkSession, items, size)(F.col(text_col))
        found = more if found is None else _merge(found, more, text_col)
    return docs.withColumn(name, found)


def _merge(a: Column, b: Column, text_col: str) -> Column:
    """One result out of those of two blocks of items."""
    @F.arrow_udf(_FOUND)
    def merge(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for text, x, y in zip(texts.cast(pa.binary()), a.to_pylist(), b.to_pylist()):
            spans = []
            for s in sorted(x["spans"] + y["spans"], key=lambda s: s["start"]):
                if spans and s["start"] <= spans[-1]["stop"]:
                    spans[-1]["stop"] = max(spans[-1]["stop"], s["stop"])
                else:
                    spans.append(dict(s))
            n_hit = sum(len(words(text.as_py()[s["start"]:s["stop"]])) for s in spans)
            out.append({"n_words": x["n_words"], "n_hit": n_hit, "items": sorted({*x["items"], *y["items"]}),
                        "spans": spans})
        return pa.array(out, a.type)

    return merge(F.col(text_col), a, b)


def without_spans(text: Column, spans: Column) -> Column:
    """A text without the given byte spans."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.cast(pa.binary()), spans.to_pylist()):
            value, at, kept = text.as_py(), 0, []
            for s in gone or []:
                kept.append(value[at:s["start"]])
                at = s["stop"]
            out.append(value if value is None else b"".join([*kept, value[at:]]))
        give_back()
        return pa.array(out, pa.binary()).cast(pa.string())

    return cut(text, spans)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", drop_emptied: bool = False,
                 **options) -> DataFrame:
    """``docs`` with benchmark passages cut out of the texts; other columns and clean texts stay as they are.

    With ``drop_emptied``, documents that held nothing but such passages go.
    """
    found = find_leaks(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), benchmark, **options)
    if drop_emptied:
        found = found.filter("leaks.n_hit = 0 or leaks.n_hit < leaks.n_words")
    return found.select(*[without_spans(F.col("text"), F.col("leaks.spans")).alias(c) if c == text_col
                          else F.col(f"row.`{c}`") for c in docs.columns])
