"""Find runs of text units that occurred before, anywhere in a corpus.

A text is cut into units (lines, sentences). Each run of consecutive units gets a
128-bit hash; the earliest document holding a run keeps it, and every other
occurrence is covered. Covered positions are merged and cut out of the text.

Only hashes and positions are compared across documents. Each document sends a
hash once, however often the run occurs in it, and the earliest document per
hash is found with map-side combining, so a run shared by a third of all
documents reaches the merging task as one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm import frames

#: A run: (fingerprints of its units, first position, end position), positions counted in units.
Runs = Callable[[str], Iterable[tuple[bytes, int, int]]]

_RUNS = "doc_id long, h1 long, h2 long, start int, stop int, again boolean"


def fingerprint(unit: str) -> bytes:
    return xxhash.xxh3_128_digest(unit.encode())


def hash_runs(texts: DataFrame, runs: Runs) -> DataFrame:
    """The runs of each text; ``again`` marks those that the same text already held."""
    def work(ids, values):
        doc, digests, start, stop, again = [], [], [], [], []
        for i, value in zip(ids, values):
            seen = set()
            for run, a, b in runs(value.decode()):
                digest = xxhash.xxh3_128_digest(run)
                doc.append(i)
                digests.append(digest)
                start.append(a)
                stop.append(b)
                again.append(digest in seen)
                seen.add(digest)
        halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
        return {"doc_id": doc, "h1": halves[:, 0], "h2": halves[:, 1], "start": start, "stop": stop, "again": again}

    return frames.map_texts(texts.filter("doc_id is not null and text <> ''"), _RUNS, work)


def covered(texts: DataFrame, runs: Runs) -> DataFrame:
    """(doc_id, spans): the unit ranges of each document that repeat an earlier occurrence."""
    every = hash_runs(texts, runs)
    first = (every.filter("not again").groupBy("h1", "h2")
             .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
             .filter("first_doc < last_doc").drop("last_doc"))
    # Written first, so that both sides of the join are plain shuffles and a hot hash's rows can be split.
    later = every.join(frames.materialize(first), ["h1", "h2"], "left").filter("again or doc_id > first_doc")
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def cut_out(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str,
            units: Callable[[str], list[str]]) -> DataFrame:
    """``docs`` with the covered units gone from the text, and ``n_units`` and ``n_removed`` beside it."""
    kind = pa.struct([("text", pa.string()), ("n_units", pa.int32()), ("n_removed", pa.int32())])

    def keep(text: str | None, gone: list[dict] | None) -> tuple[str | None, int, int]:
        parts = units(text) if text else []
        if not gone:
            return text, len(parts), 0
        edge = np.zeros(len(parts) + 1, dtype=np.int32)
        np.add.at(edge, [s["start"] for s in gone], 1)
        np.add.at(edge, [s["stop"] for s in gone], -1)
        hit = np.cumsum(edge[:-1]) > 0
        return "".join(p for p, h in zip(parts, hit) if not h), len(parts), int(hit.sum())

    @F.arrow_udf("text string, n_units int, n_removed int")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done = []
        for a, b in frames.slices(texts):
            columns = zip(*map(keep, texts[a:b].to_pylist(), spans[a:b].to_pylist()))
            done.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)))
            del columns
            frames.give_back()
        return pa.concat_arrays(done) if done else pa.array([], kind)

    row = F.struct(*[F.col(f"d.`{c}`").alias(c) for c in docs.columns])
    joined = docs.alias("d").join(spans.alias("s"), F.col(f"d.`{id_col}`").cast("long") == F.col("s.doc_id"), "left")
    x = joined.select(row.alias("row"), kept(F.col(f"d.`{text_col}`"), F.col("s.spans")).alias("kept"))
    return x.select(*[F.col("kept.text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns
                      if c not in ("n_units", "n_removed")],
                    "kept.n_units", "kept.n_removed")
