"""Ordered neighbours and positions within a key, without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` put every row of a key in one
task; one busy key (a monitoring payment id, the shared ``null-b``) would then
hold a large share of all records in a single sort. Here rows are split by
(key, bucket), where ``bucket`` never decreases along the order: a slice between
two borders, or a time slice of the record timestamp. Neighbours are found
within a slice. What positions and running values take from earlier slices comes
through a summary with one row per (key, bucket), so only small rows are
exchanged again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000

#: Records between two borders, on average and at least, and about the most borders that every task is sent (some 15 MB).
BORDER_EVERY, MOST_BORDERS = 256, 1 << 17

#: Slices into which rows without a key are dealt.
KEYLESS_SLICES = 1024


def time_bucket(ts: Column, bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """The slice a record falls into: whole multiples of ``bucket_ms`` since the epoch."""
    return F.floor(ts / F.lit(bucket_ms)).cast("bigint")


def border_distance(rows: int) -> int:
    """How many records to put between borders, so that ``rows`` records have few enough to broadcast."""
    return max(BORDER_EVERY, -(-rows // MOST_BORDERS))


def link_neighbours(df: DataFrame, key: str, order: list[str], node: Column, looks_back: Column,
                    border_every: int = BORDER_EVERY, drop_copies: bool = True) -> DataFrame:
    """Add the ``node`` struct of one neighbour per row, within its key and in ``order``: ``prev`` or ``next``.

    Rows that ``looks_back`` get the row before them as ``prev``, the others the
    row after them as ``next``. Added ``bucket`` numbers the slices of a key.

    Slices follow the records, not the clock: one row in ``border_every``,
    chosen by a hash of its ``order`` columns, begins a new slice, so a burst is
    cut however short it is. That row also closes the slice before, where it
    finds its ``prev``, and only the copy that sees the wanted neighbour stays.
    So slices need no link afterwards: the rows are computed and shuffled once.
    Choose ``border_every`` by ``border_distance``, as all borders are broadcast.
    ``df`` is read twice, but for the borders only in the ``order`` columns and
    the rows chosen by them.

    With ``drop_copies`` rows equal in every ``order`` column are copies of one
    record and only one is kept. Rows without a key have no neighbours and are
    spread by their hash; callers must ignore what they are given.
    """
    at, place = F.struct(*order), F.xxhash64(*order)
    borders = (df.filter(F.pmod(place, F.lit(border_every)) == 0).filter(F.col(key).isNotNull())
               .groupBy(key).agg(F.sort_array(F.collect_set(at)).alias("_borders")))
    # Binary search for the number of borders up to a row.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(MOST_BORDERS.bit_length() + 1))])
    passed = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get("_borders", n + step - F.lit(1)) <= at, n + step).otherwise(n))
    own = (F.when(F.col(key).isNull(), F.pmod(place, F.lit(KEYLESS_SLICES)).cast("int"))
           .when(F.col("_borders").isNull(), F.lit(0)).otherwise(passed))
    x = df.join(F.broadcast(borders), key, "left").withColumn("_own", own)
    border = F.coalesce(F.get("_borders", F.col("_own") - F.lit(1)) == at, F.lit(False))
    x = x.withColumn("_border", border).drop("_borders").withColumn("bucket", F.explode(
        F.when(F.col("_border"), F.array(F.col("_own") - F.lit(1), "_own")).otherwise(F.array("_own"))))
    w = Window.partitionBy(key, "bucket").orderBy(*order)
    if drop_copies:
        x = (x.withColumn("_dup", F.coalesce(F.lag(at).over(w) == at, F.lit(False)))
             .filter(~F.col("_dup")).drop("_dup"))
    x = (x.withColumn("_node", node).withColumn("_back", looks_back)
         .withColumn("_before", F.lag("_node").over(w)).withColumn("_after", F.lead("_node").over(w)))
    return (x.filter(~F.col("_border") | (F.col("_back") == (F.col("bucket") < F.col("_own"))))
            .withColumn("prev", F.when(F.col("_back"), F.col("_before")))
            .withColumn("next", F.when(~F.col("_back"), F.col("_after")))
            .drop("_own", "_border", "_node", "_back", "_before", "_after"))


def position_in_key(df: DataFrame, key: str, bucket: str, order: list[str], name: str = "seq") -> DataFrame:
    """Add the 1-based position of each row among its key's rows in ``order``, bucket by bucket.

    ``df`` is read twice (rows and per-slice counts); pass a materialized frame
    (a checkpoint or a written table) when it is expensive to compute.
    """
    w = Window.partitionBy(key, bucket).orderBy(*order)
    x = df.withColumn("_lpos", F.row_number().over(w))
    s = x.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    s = (s.select(key, bucket, F.sum("_n").over(wb).alias("_before"))
         .filter(F.col("_before").isNotNull()))
    return (x.join(s, [key, bucket], "left")
            .withColumn(name, (F.col("_lpos") + F.coalesce(F.col("_before"), F.lit(0))).cast("bigint"))
            .drop("_lpos", "_before"))


def last_before(df: DataFrame, key: str, bucket: str, order: list[str], node: str) -> DataFrame:
    """Replace ``node`` by that of the nearest earlier row of the key that has one, null if none has."""
    before = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col(node).isNotNull(), F.struct(F.struct(*order).alias("o"), F.col(node).alias("n"))))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    s = (df.groupBy(key, bucket).agg(last.alias("_last"))
         .select(key, bucket, F.last("_last.n", ignorenulls=True).over(earlier).alias("_earlier")))
    x = df.withColumn("_near", F.last(node, ignorenulls=True).over(before)).join(s, [key, bucket], "left")
    return x.withColumn(node, F.coalesce("_near", "_earlier")).drop("_near", "_earlier")


def least_after(df: DataFrame, key: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the least ``value`` of the key's later rows, null if there are none."""
    later = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    beyond = Window.partitionBy(key).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    s = (df.groupBy(key, bucket).agg(F.min(value).alias("_least"))
         .select(key, bucket, F.min("_least").over(beyond).alias("_beyond")).filter(F.col("_beyond").isNotNull()))
    x = df.withColumn("_near", F.min(value).over(later)).join(s, [key, bucket], "left")
    return x.withColumn(name, F.least("_near", "_beyond")).drop("_near", "_beyond")
