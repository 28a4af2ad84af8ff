"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are linked, and documents are
grouped by what links can reach. Links are found with pivot distance tables: the
Hamming distances of every fingerprint to a set of reference fingerprints. Two
fingerprints within ``bits`` of each other differ by at most ``bits`` in every
such distance, so pairs with a greater difference anywhere are discarded, and
only the others are compared bit by bit.

Tables alone give no key to deal fingerprints out by. For that, the 64 bits are
cut into ``BLOCKS``; a linked pair differs in at most ``bits`` of them, so for
some choice of ``bits`` blocks it agrees on all the rest. Fingerprints that agree
there form a group. At two bits and eight blocks a group can hold at most 2^16
different fingerprints, whatever the data; equal fingerprints count once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm import components
from ledgerlink.llm.frames import give_back, materialize

BLOCKS = 8
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 24, dtype=np.uint64)

#: For each value of a byte, its bits, lowest first; and where each byte of a hash is counted.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_PLACE = np.arange(8, dtype=np.uint16) * 256


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], stops[:-1]])[:max(1, len(words) - shingle + 1)].tolist()
    stops = (stops[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048)
    set_in = (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """SimHash of ``shingle``-word runs as a signed 64-bit number; ASCII case and white space don't count."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())]
        give_back()
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


def links(group: np.ndarray, bits: int) -> tuple[list[int], list[int]]:
    """Positions of linked fingerprints: enough links to connect all that belong together."""
    table = np.bitwise_count(group[:, None] ^ PIVOTS).astype(np.int8)
    left, ones, others = np.arange(1, len(group)), [], []
    queue = [0]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        x = queue.pop()
        near = left
        for pivot in range(0, len(PIVOTS), 8):  # a few distances at a time discard most pairs early
            part = slice(pivot, pivot + 8)
            near = near[(np.abs(table[near, part] - table[x, part]) <= bits).all(axis=1)]
        near = near[np.bitwise_count(group[near] ^ group[x]) <= bits]
        if len(near):
            ones += [x] * len(near)
            others += near.tolist()
            queue += near.tolist()
            left = np.setdiff1d(left, near, assume_unique=True)
    return ones, others


def find_links(prints: DataFrame, bits: int, blocks: int = BLOCKS) -> DataFrame:
    """(a, b): links between rows of (fingerprint, id), each fingerprint once, that connect all within ``bits``."""
    edge = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for free in combinations(range(blocks), bits):
        mask = ~sum((1 << edge[k + 1]) - (1 << edge[k]) for k in free)
        masks.append((mask + 2**63) % 2**64 - 2**63)
    keys = F.array(*[F.struct(F.lit(k).cast("short").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest"))
                     for k, m in enumerate(masks)])
    groups = (prints.select("fingerprint", "id", F.explode(keys).alias("key"))
              .groupBy("key.choice", "key.rest").agg(F.collect_list(F.struct("fingerprint", "id")).alias("members"))
              .filter(F.size("members") > 1).select("members"))

    def compare(batches):
        for batch in batches:
            members = batch.column(0)
            flat, ends = members.flatten(), np.cumsum(members.value_lengths())
            prints, ids = (flat.field(k).to_numpy() for k in (0, 1))
            found: tuple[list, list] = ([], [])
            for a, b in zip(np.concatenate([[0], ends[:-1]]), ends):
                for out, at in zip(found, links(prints[a:b].view(np.uint64), bits)):
                    out.append(ids[a:b][np.array(at, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["a", "b"])
            give_back()

    return groups.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row; a component is named by its smallest id.

    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other. Rows without an id take no part and get no row.
    """
    prints = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                     fingerprints(F.col(text_col), shingle).alias("fingerprint"))
                         .filter("doc_id is not null"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    reached = components.connected_components(find_links(distinct, bits))
    named = (distinct.join(reached, F.col("id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
             bits: int = 2) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates; rows without an id all stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, bits)
    dropped = found.filter("doc_id <> component_id").select("doc_id").alias("dropped")
    return docs.join(dropped, docs[id_col].cast("long") == F.col("dropped.doc_id"), "left_anti")
