"""Recover from a period in which the booking service gave wrong answers.

The responses of that period are void. The pending-request store is taken back to
the start of the period, and both logs are applied again from there without them.
Requests that a void response had confirmed are thus open again: a later response
confirms them, a later request replaces them, or they are still pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import session
from ledgerlink.operators import correlate, encode, postings
from ledgerlink.plans import batch, inputs, runs
from ledgerlink.schemas import CHANGELOG_TOPIC, CONFIRMATION_TOPIC
from ledgerlink.sources import versions

STORE, VOIDED, PENDING = "store-at-start", "voided", "pending"
DAY_MS = 86_400_000
COLUMNS = ["rec_partition", "rec_offset", "rec_ts", "status", "rec_key", "correlationId", "outcome", "new_partition",
           "new_offset", "new_status"]


def worst_day(pairs: DataFrame) -> tuple[int, int]:
    """Start and end of the UTC day with the most FAIL confirmations, the earliest of equals; an empty period without any."""
    days = pairs.filter("status = 'FAIL'").groupBy(F.floor(F.col("resp_ts") / F.lit(DAY_MS)).alias("day")).count()
    worst = days.orderBy(F.desc("count"), "day").first()
    return (0, 0) if worst is None else (worst.day * DAY_MS, (worst.day + 1) * DAY_MS)


def ends_of_requests(before: DataFrame, after: DataFrame, void: Column) -> DataFrame:
    """The ``void`` confirmations of one walk, and how their requests ended in the other."""
    # A restored request's coordinates are those of the changelog, so they only count together with its origin.
    request = ["booking_id", "restored", "req_partition", "req_offset"]
    lost = correlate.pairs(before.filter(void)).select(
        *request, F.col("resp_partition").alias("rec_partition"), F.col("resp_offset").alias("rec_offset"),
        F.col("resp_ts").alias("rec_ts"), "status", F.col("paymentUID").alias("rec_key"), "correlationId")
    confirmed = correlate.pairs(after).select(
        *request, F.lit("confirmed").alias("outcome"), F.col("resp_partition").alias("new_partition"),
        F.col("resp_offset").alias("new_offset"), F.col("status").alias("new_status"))
    pending = correlate.pending(after).select(
        "booking_id", "restored", F.col("rec_partition").alias("req_partition"), F.col("rec_offset").alias("req_offset"),
        F.lit("pending").alias("outcome"))
    ended = confirmed.unionByName(pending, allowMissingColumns=True)
    return lost.join(ended, request, "left").withColumn("outcome", F.coalesce("outcome", F.lit("overwritten"))).select(*COLUMNS)


def void_answers(w: DataFrame, from_ts: int, to_ts: int, root: str, clock: Column | None = None) -> DataFrame:
    """Void the responses with ``from_ts`` <= record time < ``to_ts`` of a walk; return what became of their requests.

    Under ``root`` it leaves the store as it was at ``from_ts``, the outcomes, the
    new confirmations as records of their topic, and the corrected pending table.
    Each is written once: repeating a finished recovery changes nothing, and an
    interrupted one goes on. ``root`` belongs to one period.
    """
    spark, run = w.sparkSession, f"{from_ts}-{to_ts}"
    if others := versions.finished(spark, f"{root}/{VOIDED}").keys() - {run}:
        raise ValueError(f"{root} holds the recovery of another period: {', '.join(sorted(others))}")
    if run not in versions.finished(spark, f"{root}/{PENDING}"):
        versions.write(correlate.pending_at(w, from_ts), f"{root}/{STORE}", run)
        void = (F.col("side") == correlate.RESPONSE) & (F.col("rec_ts") >= from_ts) & (F.col("rec_ts") < to_ts)
        after = inputs.materialize(correlate.replay(w, from_ts, void, CHANGELOG_TOPIC))
        found = versions.write(ends_of_requests(w, after, void), f"{root}/{VOIDED}", run)
        again = found.filter("outcome = 'confirmed'").select(
            F.col("new_partition").alias("resp_partition"), F.col("new_offset").alias("resp_offset"),
            F.col("rec_key").alias("paymentUID"), "correlationId", F.col("new_status").alias("status"))
        runs.publish(encode.encode_posting_confirmations(postings.project_posting_confirmation(again, clock)), root,
                     CONFIRMATION_TOPIC, run)
        versions.write(batch.pending_table(after), f"{root}/{PENDING}", run)
    return spark.read.parquet(versions.finished(spark, f"{root}/{VOIDED}")[run])


def void_faulty_answers(spark: SparkSession, tables_dir: str, output_root: str | None = None, from_ts: int | None = None,
                        to_ts: int | None = None) -> DataFrame:
    """Void a period's booking responses, by default those of the day with the most FAIL confirmations."""
    w = inputs.materialize(batch.resumed_walk(spark, tables_dir))
    if from_ts is None or to_ts is None:
        from_ts, to_ts = worst_day(correlate.pairs(w))
    return void_answers(w, from_ts, to_ts, output_root or session.run_folder(spark, "void-answers"))
