"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target size over its present size. Prefix sums of that number, plus one
random offset per source, give each document a stretch of the number line; it is
emitted once for every whole number inside its stretch. A source's total is thus
right to about one document of each size class, and no document is emitted more
often than its expected number rounded up.

Documents are counted off in strata (source, size class, hash slot), so that a
source with a third of all documents is spread over many groups, more of them the
larger the table; only the strata's counts are summed along a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash slots of a small table, and the number of documents that adds another.
SLOTS, SLOT_ROWS = 64, 100_000


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the total size. No target exceeds ``most`` times its source;
    what that leaves goes to the others by weight. With sources sorted by the
    level (target over weight) at which they fill up, the common level is the
    greatest of those that each row's remainder would give.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    x = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (turn % len(weights) + 1).cast("int")))
         .withColumn("cap", most * F.col("source_size")))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    x = x.withColumn("level", (share * F.sum("source_size").over(every) - full) / open_weight)
    return x.select("source", "source_size",
                    F.least("cap", F.col("weight") * F.max("level").over(every)).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                size_col: str | None = None, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 42, slots: int | None = None) -> DataFrame:
    """All rows of ``docs`` with the number of ``copies`` the mix takes of each.

    Adds ``size`` (words, or ``size_col`` if given), ``source_size``, ``target``
    (words wanted from the source) and ``copies``; columns of ``docs`` with those
    names are replaced. A null or empty text has size 0, null is a source of its
    own, and equal rows are separate documents. The same table and seed give the same copies.
    Without a number of ``slots``, ``docs`` is counted first, so it should be a table.
    """
    slots = slots or SLOTS + docs.count() // SLOT_ROWS
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies") and (c != "size" or size_col == c)]
    rows = docs.select(
        F.struct(*kept).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"),
        (F.coalesce(F.col(size_col), F.lit(0)).cast("long") if size_col else word_count(F.col(text_col))).alias("n"))
    rows = (rows.withColumn("band", F.floor(F.log2(F.col("n") + 1) * 2).cast("int"))
            .withColumn("slot", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(slots)).cast("int")))

    strata = rows.groupBy("source", "band", "slot").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("words"))
    targets = source_targets(strata.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source").orderBy("band", "slot").rowsBetween(Window.unboundedPreceding, -1)
    strata = strata.select("source", "band", "slot", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("before"))
    strata = strata.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("s_source"), F.col("band").alias("s_band"), F.col("slot").alias("s_slot"),
        "before", "source_size", "target")

    within = Window.partitionBy("source", "band", "slot").orderBy("id", F.xxhash64("row"))
    rows = rows.withColumn("nth", F.row_number().over(within)).join(
        strata, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("band") == F.col("s_band"))
        & (F.col("slot") == F.col("s_slot")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Steps of 1/1024 stay exact beside positions of up to 2^42.
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1024)) + 0.5) / 1024
    upto = lambda nth: F.floor(nth * rate + offset)
    place = F.col("before") + F.col("nth")
    return rows.select("row.*", *([] if size_col == "size" else [F.col("n").alias("size")]), "source_size", "target",
                       (upto(place) - upto(place - 1)).cast("int").alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy of a mix, without the mix's own columns."""
    return (mixed.filter("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("size", "source_size", "target", "copies"))
