"""The trie of conversations' beginnings: how many share each one, and what storing it once would save.

A node is a distinct sequence of first turns. It is named by 128 bits: the
exclusive or of its turns' hashes, each taken together with the turn's place, so
that taking a turn off again names the parent.

Sums over subtrees are rolled up in bands of ``BAND`` levels. Inside a band, a
node reaches at most ``BAND`` ancestors. The nodes on the border between two
bands form a trie of their own, of a ``BAND``-th of the height, which is rolled up
in the same way; its totals then go to the ancestors in the band above. Rounds
grow with the logarithm of the longest conversation, and no row is copied more
than ``BAND`` times.

Conversations are worked on in slices of turn numbers, so that a very long one is
spread over tasks. Texts are hashed where they lie and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.frames import stored
from ledgerlink.llm.mixing import word_count
from ledgerlink.operators import sequence

BAND = 8

#: Turn numbers in a slice of a conversation, and ids of conversations hashed in one piece.
SLICE_TURNS, PIECE_IDS = 1024, 65536

VALUES = ["leaves", "saved"]


def _id(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _id(F.lit(0).cast("long"), F.lit(0).cast("long"))


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, id, up, words) for each beginning of each conversation: its name, and its parent's.

    ``turns`` has conv_id, turn, role and text; only hashes of these are shuffled.
    """
    hashed = stored(turns.select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / SLICE_TURNS), F.lit(-2**62)).cast("long").alias("slice"),
        F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"),
        word_count(F.col("text")).alias("words")))
    placed = stored(sequence.position_in_key(hashed, "conv_id", "slice", ["turn", "a", "b"], "depth").select(
        "conv_id", "slice", "depth", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "a", "depth").alias("b"), "words"))
    upto = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (placed.groupBy("conv_id", "slice").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
               .select("conv_id", "slice", *[F.bit_xor(c).over(before).alias(f"earlier_{c}") for c in "ab"])
               .filter("earlier_a is not null"))
    x = placed.select("*", *[F.bit_xor(c).over(upto).alias(f"upto_{c}") for c in "ab"]).join(
        earlier, ["conv_id", "slice"], "left")
    a, b = (F.col(f"upto_{c}").bitwiseXOR(F.coalesce(f"earlier_{c}", F.lit(0))) for c in "ab")
    return x.select("conv_id", "depth", _id(a, b).alias("id"),
                    _id(a.bitwiseXOR(F.col("a")), b.bitwiseXOR(F.col("b"))).alias("up"), "words")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(*[F.sum(v).alias(v) for v in VALUES])


def _within_bands(steps: DataFrame, values: DataFrame) -> DataFrame:
    """Send ``values``, each given at one place (conv_id, depth), to all ancestors in the place's band, and sum them.

    The row with a null id adds up what was sent; it belongs to no node.
    """
    rows = steps.select("conv_id", "depth", "up", *[F.lit(0).cast("long").alias(v) for v in VALUES]).unionByName(
        values.select("conv_id", "depth", *VALUES), allowMissingColumns=True)
    # From the deepest place up; the frame takes in all rows of a place.
    below = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / BAND)).orderBy(F.desc("depth"))
    return _sums(rows.select(F.col("up").alias("id"), *[F.sum(v).over(below).alias(v) for v in VALUES])
                 .filter("leaves <> 0 or saved <> 0"))


def sums_below(steps: DataFrame, nodes: DataFrame, values: DataFrame, deepest: int) -> DataFrame:
    """(id, *VALUES): for each node the sum of the values of all nodes below it; nodes without any are left out.

    ``steps`` are the places (conv_id, depth) of the conversations, each with the id of its node and of its parent.
    ``nodes`` gives one of these places for every node, ``values`` the values there.
    """
    near = _within_bands(steps, values)
    if deepest <= BAND:
        return near
    near = stored(near)
    border = F.col("depth") % BAND == 0
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / BAND)).orderBy("depth").rowsBetween(
        Window.unboundedPreceding, 0)
    level = (F.col("depth") / BAND).cast("long").alias("depth")
    roots = stored(steps.withColumn("up", F.first("up").over(band)).filter(border).select("conv_id", level, "id", "up"))
    places = nodes.filter(border).select("conv_id", level, "id")
    far = sums_below(roots, places, places.join(near, "id"), deepest // BAND)
    total = places.join(_sums(near.unionByName(far)), "id").withColumn("depth", F.col("depth") * BAND)
    return _sums(near.unionByName(_within_bands(steps, total)))


def digest_ids(members: DataFrame) -> DataFrame:
    """(id, sha256) of the conv_ids of each ``id``, as decimal numbers in ascending order with commas between.

    The numbers are sorted and written in pieces of limited size; a digest only takes up one piece after the other.
    """
    pieces = (members.groupBy("id", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            ids, done = list(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())), []
            for own, text in zip(ids, batch.column("text")):
                if own == last:
                    sha.update(b",")
                else:
                    if sha:
                        done.append((*last, sha.hexdigest()))
                    last, sha = own, hashlib.sha256()
                sha.update(text.as_py().encode())
            yield _digests(done)
        if sha:
            yield _digests([(*last, sha.hexdigest())])

    def _digests(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, sha = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())],
                                          ["a", "b", "sha256"])

    dealt = pieces.repartition("id").sortWithinPartitions("id", "piece").select("id.a", "id.b", "text")
    return dealt.mapInArrow(digest, "a long, b long, sha256 string").select(_id(F.col("a"), F.col("b")).alias("id"), "sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id`` that of the beginning one turn
    shorter, ``n_convs`` their number, ``n_children`` the number of ways in which they go on. Over a node and all
    below it, ``n_leaves`` counts the nodes that end there, and ``saved_tokens`` the words that needn't be stored again.
    ``ends_sha256`` is the digest of the conversations that have no further turn.

    ``conversations`` lists the ids of all conversations, those without turns included; by default those in ``turns``.
    Turns go by ``turn_col``, null first, equal numbers in a fixed order; repeated rows are turns of their own. A null
    role or text counts as empty. Rows without a conversation take no part. Without conversations there are no nodes.
    """
    turns = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    steps = stored(prefixes(turns))
    every = steps.select("conv_id") if conversations is None else conversations.select(F.col(conv_col).cast("long").alias("conv_id"))
    every = every.filter("conv_id is not null").distinct()

    count = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = every.agg(*count).filter("n_convs > 0").select(
        _root().alias("id"), F.lit(None).cast("struct<a:long,b:long>").alias("up"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = steps.groupBy("id", "up", "depth", "words").agg(*count).unionByName(root)
    children = nodes.filter("up is not null").groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "id", "left").select(
        "id", "up", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))

    deepest = steps.agg(F.max("depth")).first()[0] or 0
    inner = nodes.filter("depth > 0")
    below = sums_below(steps, inner, inner, deepest).select("id", *[F.col(v).alias(f"{v}_below") for v in VALUES])
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "id")).alias("last"))
    ends = digest_ids(every.join(last, "conv_id", "left").select("conv_id", F.coalesce("last.id", _root()).alias("id")))
    found = nodes.join(below, "id", "left").join(ends, "id", "left")
    parents = nodes.select(F.col("id").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    total = lambda v: F.col(v) + F.coalesce(f"{v}_below", F.lit(0))
    return found.join(parents, "up", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", total("leaves").alias("n_leaves"),
        total("saved").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
