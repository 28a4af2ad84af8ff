"""A history of the pending-request store, from which it can be restored to any point in time.

Every change of the store leaves a row in the posting flow's outbox, in the same
commit as its results: a booking request is published when its request is stored,
a confirmation when it is taken out. The outbox thus is the store's live change
feed, exactly once across stops and restarts. The store changelog of the runs before
comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import session
from ledgerlink.functions import codec
from ledgerlink.operators import changelog, sequence
from ledgerlink.plans import inputs
from ledgerlink.schemas import BOOKING_REQUEST_TOPIC, CHANGELOG_TOPIC, CONFIRMATION_TOPIC
from ledgerlink.sources import versions
from ledgerlink.streaming import jobs

ORDER = ["feed", "first", "second", "third", "fourth"]
ENTRY = ["booking_id", "topic", "rec_partition", "rec_offset", "rec_ts"]

#: Slices of the changelog of earlier runs lie before all slices of the feed.
EARLIER = -(2 ** 50)
OFFSETS = 8192


def _ordered(feed: int, *by) -> list:
    places = [F.lit(feed).alias("feed")]
    return places + [F.coalesce(x.cast("bigint"), F.lit(0)).alias(n) for x, n in zip([*by, *[F.lit(0)] * 4], ORDER[1:])]


def earlier_changes(scan: DataFrame) -> DataFrame:
    """Changes from a decoded store changelog, by offset; those of a booking id in several partitions by time."""
    spread = (scan.groupBy("rec_key").agg(F.min("rec_partition").alias("_a"), F.max("rec_partition").alias("_b"))
              .filter("_a <> _b").select("rec_key", F.lit(True).alias("_spread")))
    x = scan.join(spread, "rec_key", "left")
    by_time = F.col("_spread").isNotNull()
    of = lambda spread, single: F.when(by_time, spread).otherwise(single)
    place = _ordered(0, of(F.col("rec_ts"), F.col("rec_offset")), of(F.col("rec_partition"), F.lit(0)), F.col("rec_offset"))
    bucket = F.lit(EARLIER) + of(sequence.time_bucket(F.col("rec_ts")), F.floor(F.col("rec_offset") / OFFSETS))
    return x.select(F.col("rec_key").alias("booking_id"), F.lit(CHANGELOG_TOPIC).alias("topic"), *ENTRY[2:], "paymentUID",
                    "correlationId", (F.col("op") == changelog.UPSERT).alias("stores"), *place, bucket.alias("bucket"))


def live_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that the posting flow under ``root`` has committed so far."""
    box = spark.read.schema(jobs.outbox_schema(spark)).parquet(f"{root}/outbox")
    box = box.filter(F.col("out_topic").isin(BOOKING_REQUEST_TOPIC, CONFIRMATION_TOPIC))
    stores = F.col("out_topic") == BOOKING_REQUEST_TOPIC
    place = _ordered(1, F.col("rec_ts"), F.when(stores, 0).otherwise(1), F.col("rec_partition"), F.col("rec_offset"))
    return box.select(codec.booking_id_of(F.col("paymentUID")).alias("booking_id"), F.col("rec_topic").alias("topic"), *ENTRY[2:],
                      "paymentUID", F.col("pendingCorrelationId").alias("correlationId"), stores.alias("stores"), *place,
                      sequence.time_bucket(F.col("rec_ts")).alias("bucket"))


def history(changes: DataFrame) -> DataFrame:
    """One row per stored request that was pending for some time; ``until_ts`` is when it left, null if it hasn't.

    A request leaves at the time of the earliest later change of its booking id.
    """
    x = sequence.least_after(changes, "booking_id", "bucket", ORDER, "rec_ts", "until_ts")
    return (x.filter(F.col("stores") & (F.col("until_ts").isNull() | (F.col("until_ts") > F.col("rec_ts"))))
            .select(*ENTRY, "until_ts", "paymentUID", "correlationId"))


def pending_at(kept: DataFrame, as_of: int) -> DataFrame:
    """The store as it was at ``as_of`` (epoch ms), from its history: at most one request per booking id."""
    return kept.filter((F.col("rec_ts") <= as_of) & (F.col("until_ts").isNull() | (F.col("until_ts") > as_of))).drop("until_ts")


def pending_store_history(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the posting flow from the restored store on, and write the next version of the store's history.

    Running again with the same ``output_root`` goes on where the flow stopped. ``versions.read_current`` reads the
    table under ``output_root``/history, also while the flow runs elsewhere.
    """
    root = output_root or session.run_folder(spark, "pending-history")
    earlier = inputs.store_changelog(spark, tables_dir)
    logs = jobs.both_logs(spark, tables_dir, max_files_per_trigger)
    jobs.start_posting_flow(*logs, root, initial=changelog.restore_pending(earlier)).awaitTermination()
    return versions.write_next(history(earlier_changes(earlier).unionByName(live_changes(spark, root))), f"{root}/history")
