"""The pending-request store's changelog: decoding, restoring and compacting it.

A changelog record is keyed by booking id; its value is the store write time
as 8 big-endian bytes followed by the stored request as JSON, or null when the
entry was deleted. Restoring keeps each booking id's last record; both
restoring and compacting are one aggregation with map-side combining, so a
busy booking id costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import codec
from ledgerlink.operators import decode, sequence
from ledgerlink.schemas import ENVELOPE

UPSERT, DELETE, CORRUPT = "upsert", "delete", "corrupt"
STATE_FIELDS = ["stored_at", "eventTime", "paymentUID", "correlationId", "payload"]


def decode_changelog(env: DataFrame) -> DataFrame:
    """Typed upserts and deletes of changelog records (one row per input row)."""
    rest = F.when(F.length("value") >= 8, F.substring(F.col("value"), F.lit(9), F.length("value")))
    c = decode.classify_requests(env, value=rest)
    is_delete = F.col("value").isNull()
    ok = F.col("outcome") == decode.VALID
    op = F.when(is_delete, F.lit(DELETE)).when(ok, F.lit(UPSERT)).otherwise(F.lit(CORRUPT))
    keep = ok & ~is_delete
    return c.select("rec_key", "rec_partition", "rec_offset", "rec_ts", op.alias("op"),
                    F.when(keep, codec.be_long(F.col("value"))).alias("stored_at"),
                    *[F.when(keep, F.col(f)).alias(f) for f in decode.REQUEST_FIELDS],
                    "key", "value", "partition", "offset", "timestamp")


def last_per_key(df: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """Each key's last record: greatest offset within one partition; across partitions greatest (ts, partition, offset).

    Returns ``key`` plus the ``carry`` columns of that record. Copies give the
    same maximum, so they need no de-duplication.
    """
    by_offset = F.struct(F.col("rec_offset"), F.col("rec_ts"), F.col("rec_partition"),
                         F.struct(*carry).alias("c"))
    by_time = F.struct(F.col("rec_ts"), F.col("rec_partition"), F.col("rec_offset"),
                       F.struct(*carry).alias("c"))
    agg = df.groupBy(key).agg(F.min("rec_partition").alias("_pmin"), F.max("rec_partition").alias("_pmax"),
                              F.max(by_offset).alias("_o"), F.max(by_time).alias("_t"))
    pick = F.when(F.col("_pmin") == F.col("_pmax"), F.col("_o.c")).otherwise(F.col("_t.c"))
    return agg.select(key, pick.alias("_c")).select(key, "_c.*")


def restore_pending(scan: DataFrame, as_of: int | None = None) -> DataFrame:
    """Pending requests rebuilt from decoded changelog rows: last write wins, deletes and corrupt entries remove.

    With ``as_of`` (epoch ms) the store is restored as it was then: records with a later time are left out.
    """
    scan = scan if as_of is None else scan.filter(F.col("rec_ts") <= as_of)
    last = last_per_key(scan, "rec_key", ["op", *STATE_FIELDS, "rec_partition", "rec_offset", "rec_ts"])
    return (last.filter(F.col("op") == UPSERT)
            .select(F.col("rec_key").alias("booking_id"), *STATE_FIELDS, "rec_partition", "rec_offset", "rec_ts"))


def compact(scan: DataFrame) -> DataFrame:
    """Each booking id's surviving changelog record, bytes unchanged; deleted entries dropped."""
    last = last_per_key(scan, "rec_key", ["op", "key", "value", "partition", "offset", "timestamp",
                                          "rec_partition", "rec_offset", "rec_ts"])
    return last.filter(F.col("op") == UPSERT).select("key", "value", "partition", "offset", "timestamp")


def encode_change_feed(feed: DataFrame, topic: str, partitions: int = 8, after: int = -1) -> DataFrame:
    """A change feed (``correlate.changelog`` rows) as store-changelog records for a later restore.

    key = booking id; value = the write time (the triggering record's time) as
    8 big-endian bytes followed by the request as JSON for an upsert, null for
    a delete. Each booking id keeps to one partition. A partition's changes are
    numbered in store order from ``after`` + 1, so the last record of an id is
    its last change, and a run that is given the last offset before it continues
    the changelog. ``feed`` is read twice.
    """
    up = F.col("op") == UPSERT
    prefix = F.unhex(F.lpad(F.hex(F.col("rec_ts")), 16, "0"))
    body = codec.to_json_value([(f, F.col(f)) for f in decode.REQUEST_FIELDS])
    dealt = (feed.withColumn("side", F.when(up, 0).otherwise(1))
             .withColumn("partition", F.pmod(F.hash("booking_id"), F.lit(partitions)).cast("int"))
             .withColumn("bucket", sequence.time_bucket(F.col("rec_ts"))))
    placed = sequence.position_in_key(dealt, "partition", "bucket", ["rec_ts", "side", "rec_partition", "rec_offset"],
                                      "place")
    return placed.select(
        codec.utf8_bytes(F.col("booking_id")).alias("key"),
        F.when(up, F.concat(prefix, body)).alias("value"),
        F.lit(topic).alias("topic"), "partition",
        (F.col("place") + F.lit(after)).alias("offset"),
        F.timestamp_millis(F.col("rec_ts")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.array().cast(ENVELOPE["headers"].dataType).alias("headers"))
