"""Remove byte strings that an earlier document already held, by suffix order.

A position has an earlier match if a document with a smaller id holds the same
``LENGTH`` bytes. One suffix array over a whole corpus fits no machine, so suffixes
are dealt out such that those with equal beginnings meet: by the least hash among
the 12-byte strings in their first ``LENGTH`` bytes. Neighbouring suffixes mostly
share that hash and travel as one segment of text. Each shard puts its suffixes in
order, as far as the first ``LENGTH`` bytes. In that order, the nearest suffixes of
smaller documents before and after a position share the most with it of all earlier
ones, which gives its longest previous factor; one of ``LENGTH`` bytes is a match.

A segment that a slice of documents holds several times is sent for its first
document only. Segments at the edges of a shared passage run on into each
document's own text, so they stay apart, and a common passage has as many as it
has documents. Hashes with that many positions are found in a sample first; their
positions are dealt out by the whole string instead, and the first document of
each string is an aggregation, so no group grows with the number of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm import frames

LENGTH, GRAM = 50, 12

#: Bytes of text whose segments make one shard, and positions that are put in order at once.
SHARD_BYTES, ORDER_ROWS = 8 << 20, 1 << 18

#: Strings that are compared with their neighbours at once.
FACTOR_ROWS = 1 << 15

#: Steps from value to value in search of a smaller one, before all that is left is searched by halves.
JUMPS = 24

#: A hash with more positions than this is not put in order by one task; one document in ``SAMPLE`` is counted for that.
GROUP_POSITIONS, SAMPLE = 1 << 20, 32

_SHARD = "shard int, doc array<long>, meta binary, text binary"
_SPANS = "doc_id long, start int, stop int"
_STRINGS = _SPANS + ", string binary"


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position; ``data`` has that many more at its end."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64)
    apart = GRAM - 8
    mixed = words[:-apart] * np.uint64(0x9E3779B97F4A7C15) ^ (words[apart:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def segments(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, count, hash) of runs of positions, in the joined texts, whose next ``length`` bytes have the same least hash."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    inside = np.zeros(ends[-1] + 1, np.int32)
    long = sizes >= length
    inside[(ends - sizes)[long]] += 1
    inside[ends[long] - length + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    least, width, target = gram_hashes(b"".join([*texts, bytes(length + 8)])), 1, length - GRAM + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[:len(inside)]
    edge = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]), [True]]))
    start, count = edge[:-1], np.diff(edge)
    kept = inside[start]
    return start[kept], count[kept], least[start[kept]]


def large_groups(texts: DataFrame, length: int) -> np.ndarray:
    """Hashes whose distinct segments hold more than about ``GROUP_POSITIONS`` positions."""
    def count(ids, texts):
        joined = b"".join(texts)
        found = {joined[a:a + n + length - 1]: (n, h) for a, n, h in zip(*(x.tolist() for x in segments(texts, length)))}
        n, least = zip(*found.values())
        return {"least": np.array(least, np.uint64).view(np.int64), "n": list(n)}

    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    large = (frames.map_texts(sample, "least long, n long", count).groupBy("least").agg(F.sum("n").alias("n"))
             .filter(F.col("n") * SAMPLE > GROUP_POSITIONS))
    return np.array([r.least for r in large.collect()], np.int64).view(np.uint64)


def _strings(large: np.ndarray, length: int):
    """Hash the string at each position of the large groups; the ranges that a slice repeats are settled and have no hash."""
    def work(ids, texts):
        order = sorted(range(len(ids)), key=ids.__getitem__)
        ids, texts = np.array([ids[k] for k in order], np.int64), [texts[k] for k in order]
        start, count, least = segments(texts, length)
        held = np.isin(least, large)
        start, count = start[held], count[held]
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        ends = np.cumsum([len(t) for t in texts])
        which = np.searchsorted(ends, at, side="right")
        doc, at_doc = ids[which], at - (ends - [len(t) for t in texts])[which]
        joined, first = b"".join(texts), {}
        strings = [xxhash.xxh3_128_digest(joined[a:a + length]) for a in at.tolist()]
        sent = np.array([first.setdefault(x, d) == d for x, d in zip(strings, doc.tolist())], bool)
        new, old = np.flatnonzero(sent), np.flatnonzero(~sent)
        cut = np.flatnonzero((np.diff(at[old]) != 1) | (np.diff(which[old]) != 0))
        begin, end = (old[np.append(0, cut + 1)], old[np.append(cut, -1)]) if len(old) else (old, old)
        return {"doc_id": np.append(doc[new], doc[begin]), "start": np.append(at_doc[new], at_doc[begin]),
                "stop": np.append(at_doc[new], at_doc[end]) + length,
                "string": [strings[k] for k in new] + [None] * len(begin)}

    return work


def _match_strings(texts: DataFrame, large: np.ndarray, length: int) -> DataFrame:
    """What earlier documents hold of the positions in large groups."""
    every = frames.materialize(frames.map_texts(texts, _STRINGS, _strings(large, length)))
    first = (every.filter("string is not null").groupBy("string")
             .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
             .filter("first_doc < last_doc").drop("last_doc"))
    later = every.join(frames.materialize(first), "string").filter("doc_id > first_doc")
    return later.select("doc_id", "start", "stop").union(every.filter("string is null").select("doc_id", "start", "stop"))


def _deal(shards: int, length: int, large: np.ndarray):
    """Turn a slice of documents into segments by shard, without large groups; ones that the slice repeats are settled here."""
    def work(ids, texts):
        order = sorted(range(len(ids)), key=ids.__getitem__)
        ids, texts = [ids[k] for k in order], [texts[k] for k in order]
        start, count, least = segments(texts, length)
        if len(large):
            start, count, least = (x[~np.isin(least, large)] for x in (start, count, least))
        ends = np.cumsum([len(t) for t in texts])
        which = np.searchsorted(ends, start, side="right")
        begin = start - (ends - [len(t) for t in texts])[which]
        doc, joined, first = np.array(ids, np.int64)[which], b"".join(texts), {}
        parts = [joined[a:b + length - 1] for a, b in zip(start.tolist(), (start + count).tolist())]
        sent = np.array([first.setdefault(p, d) == d for p, d in zip(parts, doc.tolist())], bool)
        # What is settled needs no other slice, so it stays together instead of meeting by passage.
        own_shard = xxhash.xxh64_intdigest(str(ids[0])) % shards
        shard = np.where(sent, (least % np.uint64(shards)).astype(np.int64), own_shard)
        by = np.argsort(shard, kind="stable")
        shard, doc, at, n, sent = shard[by], doc[by], begin[by], count[by], sent[by]
        out: dict[str, list] = {"shard": [], "doc": [], "meta": [], "text": []}
        cuts = np.flatnonzero(np.diff(shard)) + 1
        pack = zstandard.ZstdCompressor(level=6)
        for a, b in zip([0, *cuts], [*cuts, len(shard)]) if len(shard) else ():
            own = np.sort(np.unique(doc[a:b]))
            new = sent[a:b]
            out["shard"].append(int(shard[a]))
            out["doc"].append(own)
            # By columns, so that equal bytes lie together.
            out["meta"].append(pack.compress(np.stack([np.searchsorted(own, doc[a:b]), at[a:b], n[a:b], new])
                                             .astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()))
            out["text"].append(pack.compress(b"".join(parts[k] for k in by[a:b][new])))
        return out

    return work


def _least(data: bytes, n: np.ndarray, length: int) -> np.ndarray:
    """For joined segments of ``n`` positions each, the hash by which they were dealt: the least within each."""
    begin = np.concatenate([[0], np.cumsum(n + length - 1)])[:-1]
    edge = np.stack([begin, begin + n + length - GRAM], axis=1).ravel()
    return np.minimum.reduceat(gram_hashes(data + bytes(GRAM)), edge)[::2] if len(n) else np.empty(0, np.uint64)


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the nearest smaller one before it, -1 where there is none."""
    # Place -1 reads the last entry, which ends every search.
    found, ended = np.append(np.arange(len(values)) - 1, -1), np.append(values, np.iinfo(values.dtype).min)
    left = np.flatnonzero(ended[found[:-1]] >= values)
    for _ in range(JUMPS):  # what is no smaller than a value has its own nearest smaller one no later
        found[left] = found[found[left]]
        left = left[ended[found[left]] >= values[left]]
    if not len(left):
        return found[:-1]
    least = [values]  # of the 1, 2, 4, ... values up to a place
    while 1 << len(least) <= len(values):
        width, longer = 1 << len(least) - 1, least[-1].copy()
        np.minimum(longer[width:], least[-1][:-width], out=longer[width:])
        least.append(longer)
    value, at = values[left], found[left]
    for k in reversed(range(len(least))):
        at = np.where((at >= 0) & (least[k][at] >= value), np.maximum(at - (1 << k), -1), at)
    found[left] = at
    return found[:-1]


def smaller_neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the places of the nearest smaller ones before and after it, -1 where there is none."""
    after = smaller_before(values[::-1])[::-1]
    return smaller_before(values), np.where(after >= 0, len(values) - 1 - after, -1)


def in_order(text: np.ndarray) -> np.ndarray:
    """The places of fixed-width strings in their order; equal ones stay as they are."""
    # Eight bytes as a number settle most of it, and strings that are nearly in order are sorted fast.
    raw = text.view(np.uint8).reshape(len(text), text.dtype.itemsize)
    first = np.argsort(np.ascontiguousarray(raw[:, :8]).view(">u8").ravel().astype(np.uint64), kind="stable")
    return first[np.argsort(text[first], kind="stable")]


def previous_factors(text: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For fixed-width strings in order, the most leading bytes that each shares with one of a smaller document."""
    width = text.dtype.itemsize
    raw, longest = text.view(np.uint8).reshape(len(text), width), np.zeros(len(text), np.int32)
    for other in smaller_neighbours(doc):
        at = np.flatnonzero(other >= 0)
        for part in np.array_split(at, len(at) // FACTOR_ROWS + 1):
            differ = raw[part] != raw[other[part]]
            longest[part] = np.maximum(longest[part], np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    return longest


def _match(length: int):
    """Put a shard's suffixes in order and return what earlier documents hold."""
    def spans(doc, at, covered_from, covered_to):
        return pa.table({"doc_id": pa.array(doc, pa.int64()), "start": pa.array(at + covered_from, pa.int32()),
                         "stop": pa.array(at + covered_to + length - 1, pa.int32())})

    def work(shard: pa.Table) -> pa.Table:
        unpack, found, kept, texts, least = zstandard.ZstdDecompressor(), [], [], [], []
        for own, meta, text in zip(*(shard.column(c) for c in ("doc", "meta", "text"))):
            raw = np.frombuffer(unpack.decompress(meta.as_py()), np.uint8).reshape(4, -1).T
            which, at, n, new = np.ascontiguousarray(raw).view("<i4").reshape(4, -1).astype(np.int64)
            doc, new = own.values.to_numpy()[which], new == 1
            found.append(spans(doc[~new], at[~new], 0, n[~new]))
            kept.append(np.stack([doc[new], at[new], n[new]]))
            texts.append(unpack.decompress(text.as_py()))
            least.append(_least(texts[-1], n[new], length))
        doc, at, n = np.concatenate(kept, axis=1)
        data, least = b"".join(texts), np.concatenate(least)
        texts.clear()
        begin = np.concatenate([[0], np.cumsum(n + length - 1)])[:-1]
        by = np.argsort(least, kind="stable")
        group = np.cumsum(np.concatenate([[0], np.diff(least[by].view(np.int64)) != 0])[:len(by)])
        # A segment whose hash no other one has needs no look.
        by = by[np.bincount(group)[group] > 1] if len(by) else by
        group = np.cumsum(np.concatenate([[0], np.diff(least[by].view(np.int64)) != 0])[:len(by)])
        windows = np.ndarray(max(0, len(data) - length + 1), f"S{length}", data, strides=(1,))
        total = np.cumsum(n[by])
        a = 0
        while a < len(by):  # whole groups, until there are enough positions
            b = int(np.searchsorted(total, (total[a - 1] if a else 0) + ORDER_ROWS))
            b = int(np.searchsorted(group, group[min(b, len(by) - 1)], side="right"))
            own = by[a:b]
            segment = np.repeat(own, n[own])
            offset = np.arange(len(segment)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
            text = windows[begin[segment] + offset]
            order = in_order(text)
            later = np.empty(len(order), bool)
            later[order] = previous_factors(text[order], doc[segment][order]) == length
            change = np.concatenate([[True], (later[1:] != later[:-1]) | (segment[1:] != segment[:-1]), [True]])
            edge = np.flatnonzero(change)
            x, y = edge[:-1][later[edge[:-1]]], edge[1:][later[edge[:-1]]]
            found.append(spans(doc[segment[x]], at[segment[x]], offset[x], offset[x] + y - x))
            a = b
        return pa.concat_tables(found)

    return work


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, stop): byte ranges made of ``length``-byte strings that also start in a smaller doc_id; they may overlap."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.filter(F.octet_length("text") >= length)
    large = large_groups(texts, length) if total > GROUP_POSITIONS else np.empty(0, np.uint64)
    dealt = frames.map_texts(texts, _SHARD, _deal(int(total // SHARD_BYTES) + 1, length, large))
    spans = dealt.groupBy("shard").applyInArrow(_match(length), _SPANS)
    return spans.union(_match_strings(texts, large, length)) if len(large) else spans


def dedup_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of each row: the byte ranges removed, and the bytes that are left.

    A byte goes if it lies in a ``length``-byte string that also starts in a
    document with a smaller id. Texts are judged as they came, null as empty.
    Ids are taken to be unique: equal rows are treated alike, and rows without an
    id take no part and get no row.
    """
    texts = frames.texts_only(docs, id_col, text_col).filter("doc_id is not null")

    def pack(ids, values):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return {"doc_id": ids, "body": [squeeze(v) for v in values]}

    spans = repeated_spans(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    joined = frames.map_texts(texts, "doc_id long, body binary", pack).join(spans, "doc_id", "left")

    @F.arrow_udf("struct<n_bytes:long,spans:array<struct<start:int,stop:int>>,kept:binary>")
    def cut(bodies: pa.Array, found: pa.Array) -> pa.Array:
        out, unpack = [], zstandard.ZstdDecompressor()
        for body, ranges in zip(bodies, found):
            text, spans = unpack.decompress(body.as_py()), []
            if ranges.is_valid:
                start, stop = (ranges.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(stop[order])
                new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                spans = list(zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist()))
            kept, at = [], 0
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            out.append({"n_bytes": len(text), "spans": [{"start": a, "stop": b} for a, b in spans],
                        "kept": b"".join([*kept, text[at:]])})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct(
            [("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.binary())]))

    return joined.select("doc_id", cut("body", "found").alias("x")).select("doc_id", "x.*")
