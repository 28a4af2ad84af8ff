"""Batch jobs over a folder of exported topic logs.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame; jobs
that publish write under a fresh folder in the shared checkpoint folder (see
``ledgerlink.session.run_folder``) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import session
from ledgerlink.functions import codec
from ledgerlink.operators import audit, changelog, correlate, decode, encode, postings, reports, sequence
from ledgerlink.plans import inputs
from ledgerlink.schemas import (BOOKING_REQUEST_TOPIC, CHANGELOG_TOPIC, CONFIRMATION_TOPIC, REPARTITION_TOPIC,
                                REQUEST_LOG, RESPONSE_LOG, RESPONSE_TOPIC, STORE_CHANGELOG)
from ledgerlink.sources import topics, versions

PAIR_COLUMNS = ["booking_id", "req_partition", "req_offset", "req_ts", "resp_partition", "resp_offset", "resp_ts",
                "paymentUID", "correlationId", "status"]
TYPED_REQUEST = ["rec_key", "rec_partition", "rec_offset", "rec_ts", *decode.REQUEST_FIELDS]
TYPED_RESPONSE = ["rec_key", "rec_partition", "rec_offset", "rec_ts", *decode.RESPONSE_FIELDS]
DEAD_COLUMNS = ["partition", "offset", "timestamp", "key", "value", "reason"]

#: From a second to a week.
REQUEST_TIMEOUTS_MS = (1_000, 10_000, 60_000, 600_000, 3_600_000, 86_400_000, 604_800_000)


# Sources and decoding ---------------------------------------------------------------------------

def scan_posting_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log with its envelope schema, one row per distinct record."""
    return inputs.log(spark, tables_dir, REQUEST_LOG)


def scan_booking_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response log with its envelope schema, one row per distinct record."""
    return inputs.log(spark, tables_dir, RESPONSE_LOG)


def scan_store_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store changelog as typed upserts, deletes and corrupt entries."""
    return inputs.store_changelog(spark, tables_dir).select(
        "rec_key", "rec_partition", "rec_offset", "rec_ts", "op", *changelog.STATE_FIELDS)


def decode_posting_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posting requests of the distinct records that decode."""
    return inputs.requests(spark, tables_dir).select(*TYPED_REQUEST)


def decode_booking_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed booking responses of the distinct records that decode, status checked."""
    return inputs.responses(spark, tables_dir).select(*TYPED_RESPONSE)


def write_dead_letters(dead: DataFrame, folder: str) -> DataFrame:
    """Append dead letters to ``folder``; return them read back."""
    dead.write.mode("append").parquet(folder)
    return dead.sparkSession.read.parquet(folder)


def dead_letter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined posting-request records with original bytes and reason, written to a folder."""
    folder = session.run_folder(spark, "dead-letter-requests")
    return write_dead_letters(inputs.dead_letters(spark, tables_dir, REQUEST_LOG), folder).select(*DEAD_COLUMNS)


def dead_letter_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined booking-response records with original bytes and reason, written to a folder."""
    folder = session.run_folder(spark, "dead-letter-responses")
    return write_dead_letters(inputs.dead_letters(spark, tables_dir, RESPONSE_LOG), folder).select(*DEAD_COLUMNS)


def strip_type_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs' distinct records with every type header removed."""
    both = inputs.log(spark, tables_dir, REQUEST_LOG).unionByName(inputs.log(spark, tables_dir, RESPONSE_LOG))
    return both.select("topic", "partition", "offset", "key", "value",
                       codec.strip_header(F.col("headers")).alias("headers"))


# Projections ------------------------------------------------------------------------------------

def rekey_by_booking_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded requests re-keyed by booking id."""
    return postings.rekey_by_booking_id(decode_posting_requests(spark, tables_dir)).select(*TYPED_REQUEST)


def repartition_by_key(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Re-keyed requests written through the repartition folder, a few files per booking id's partition."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{session.run_folder(spark, 'repartition')}/{REPARTITION_TOPIC}"
    return postings.repartition_by_key(rekey_by_booking_id(spark, tables_dir), folder, n).select(*TYPED_REQUEST)


def project_booking_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One booking request per valid posting request."""
    return postings.project_booking_request(decode_posting_requests(spark, tables_dir))


def correlate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response matched once to the latest pending request of its booking id."""
    return correlate.pairs(inputs.walk(spark, tables_dir)).select(*PAIR_COLUMNS)


def project_posting_confirmation(spark: SparkSession, tables_dir: str, clock: Column | None = None) -> DataFrame:
    """The confirmation of each matched pair, keyed by payment id."""
    return postings.project_posting_confirmation(correlate.pairs(inputs.walk(spark, tables_dir)), clock)


def stamp_event_time(spark: SparkSession, tables_dir: str, clock: Column | None = None) -> DataFrame:
    """Confirmations' event times from ``clock`` (current time by default; ``F.col('resp_ts')`` in checks)."""
    pairs = correlate.pairs(inputs.walk(spark, tables_dir))
    return postings.stamp_event_time(pairs, clock).select(
        F.col("resp_partition").alias("rec_partition"), F.col("resp_offset").alias("rec_offset"), "eventTime")


def encode_booking_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests as key and JSON value records."""
    return encode.encode_booking_requests(project_booking_request(spark, tables_dir))


def encode_posting_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting confirmations as key and JSON value records."""
    return encode.encode_posting_confirmations(project_posting_confirmation(spark, tables_dir))


def _publish(records: DataFrame, root: str, topic: str) -> DataFrame:
    folder = topics.write_topic(records.select("key", "value"), f"{root}/{topic}", topic)
    return topics.read_topic(records.sparkSession, folder)


def sink_booking_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking requests appended to the posting.booking.request folder, read back."""
    root = session.run_folder(spark, "sink")
    return _publish(encode_booking_requests(spark, tables_dir), root, BOOKING_REQUEST_TOPIC) \
        .select("key", "value", "topic")


def sink_posting_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmations appended to the posting.orchestrator.response folder, read back."""
    root = session.run_folder(spark, "sink")
    return _publish(encode_posting_confirmations(spark, tables_dir), root, CONFIRMATION_TOPIC) \
        .select("key", "value", "topic")


def publish_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both output topics of one correlation and return the written records, read back."""
    root = session.run_folder(spark, "publish")
    w = inputs.materialize(inputs.walk(spark, tables_dir))
    br = encode.encode_booking_requests(postings.project_booking_request(
        w.filter(F.col("side") == correlate.REQUEST)))
    pc = encode.encode_posting_confirmations(postings.project_posting_confirmation(correlate.pairs(w)))
    return _publish(br, root, BOOKING_REQUEST_TOPIC).unionByName(_publish(pc, root, CONFIRMATION_TOPIC))


def scan_output_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published booking requests and confirmations read back downstream as typed rows."""
    return encode.decode_published(publish_outputs(spark, tables_dir))


# Correlation ------------------------------------------------------------------------------------

def orphan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid responses that found nothing pending, with a reason."""
    return correlate.orphans(inputs.walk(spark, tables_dir))


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending-request store after all records, one row per booking id."""
    return correlate.pending(inputs.walk(spark, tables_dir)).drop("restored")


def overwritten_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests replaced by a later request of their booking id before any response."""
    return correlate.overwritten(inputs.walk(spark, tables_dir))


def correlation_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's change feed: an upsert per request, a delete per match, numbered per booking id."""
    return correlate.changelog(inputs.materialize(inputs.walk(spark, tables_dir)))


def correlation_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking id, how its requests and responses were resolved."""
    return correlate.by_key(inputs.walk(spark, tables_dir))


def strict_correlate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, but the job fails on the first response with nothing pending, naming it."""
    w = inputs.materialize(inputs.walk(spark, tables_dir))
    return strict(correlate.pairs(w).select(*PAIR_COLUMNS), correlate.orphans(w))


def strict(pairs: DataFrame, orphans: DataFrame) -> DataFrame:
    """``pairs`` if ``orphans`` is empty; otherwise evaluating the result raises an error naming the earliest orphan."""
    first = orphans.groupBy().agg(F.min(F.struct("rec_ts", "rec_partition", "rec_offset", "rec_key")).alias("o"))
    msg = F.concat(F.lit("response with nothing pending: booking id "), F.coalesce(F.col("o.rec_key"), F.lit("<null>")),
                   F.lit(", partition "), F.col("o.rec_partition").cast("string"),
                   F.lit(", offset "), F.col("o.rec_offset").cast("string"))
    # A scalar subquery is evaluated before any pair is read, so limit, first and count fail as well.
    clean = first.select(F.when(F.col("o").isNull(), F.lit(True)).otherwise(F.raise_error(msg).cast("boolean"))).scalar()
    return pairs.filter(clean)


def stale_pending_requests(spark: SparkSession, tables_dir: str, as_of: int | None = None,
                           max_age_ms: int = 3_600_000) -> DataFrame:
    """Pending requests older than ``max_age_ms`` at ``as_of`` (default: the latest valid record time)."""
    w = inputs.walk(spark, tables_dir)
    waiting = F.struct("booking_id", "rec_partition", "rec_offset", "rec_ts", "paymentUID", "correlationId")
    # Null-keyed responses count for the latest time too. Written once, so that the logs are not parsed again for it.
    records = inputs.materialize(w.select("rec_ts", F.when(correlate.is_pending(), waiting).alias("waiting")))
    now = F.lit(as_of) if as_of is not None else records.groupBy().agg(F.max("rec_ts")).scalar()
    return (records.filter(F.col("waiting").isNotNull()).select("waiting.*").withColumn("age_ms", (now - F.col("rec_ts")).cast("bigint"))
            .filter(F.col("age_ms") > F.lit(max_age_ms)))


# Store changelog --------------------------------------------------------------------------------

def restore_pending(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Pending requests rebuilt from the store changelog, as they were at ``as_of`` (epoch ms; default: its end)."""
    return inputs.restored(spark, tables_dir, as_of)


def compact_store_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog compacted to each booking id's surviving entry, written as a new topic folder."""
    folder = f"{session.run_folder(spark, 'compacted')}/{CHANGELOG_TOPIC}"
    survivors = changelog.compact(inputs.store_changelog(spark, tables_dir, distinct=False))
    (survivors.select("key", "value", F.lit(CHANGELOG_TOPIC).alias("topic"), "partition", "offset", "timestamp",
                      F.lit(0).alias("timestampType"),
                      F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))
     .write.mode("append").parquet(folder))
    return topics.read_topic(spark, folder).select("key", "value", "partition", "offset", "timestamp")


def resumed_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation walk seeded with the pending requests restored from the store changelog."""
    return inputs.walk(spark, tables_dir, restored=inputs.restored(spark, tables_dir))


def resumed_confirmations(w: DataFrame, clock: Column | None = None) -> DataFrame:
    """Confirmations of a resumed walk, flagged when the matched request came from the store."""
    conf = postings.project_posting_confirmation(correlate.pairs(w), clock, extra=["resp_ts", "restored"])
    return conf.select("rec_partition", "rec_offset", F.col("resp_ts").alias("rec_ts"), "rec_key", "correlationId",
                       "payload", "status", "restored", "eventTime")


def pending_table(w: DataFrame) -> DataFrame:
    """Pending entries after a resumed walk, with their origin."""
    return correlate.pending(w).select(
        "booking_id", F.when(F.col("restored"), F.lit("store")).otherwise(F.lit("log")).alias("origin"),
        "rec_partition", "rec_offset", "rec_ts", "eventTime", "paymentUID", "correlationId", "payload")


def resume_from_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore pending requests from the changelog, correlate both logs, publish confirmations and the pending table."""
    root = session.run_folder(spark, "resume")
    w = inputs.materialize(resumed_walk(spark, tables_dir))
    conf = resumed_confirmations(w)
    topics.write_topic(encode.encode_posting_confirmations(conf).select("key", "value"),
                       f"{root}/{CONFIRMATION_TOPIC}", CONFIRMATION_TOPIC)
    versions.write_next(pending_table(w), f"{root}/pending")
    return conf


def merge_pending_table(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The pending table after the restored store and both logs, written as its next version.

    ``versions.read_current`` reads the table under ``table_root``. The same
    logs give the same rows, however often they are merged.
    """
    root = table_root or session.run_folder(spark, "pending-table")
    return versions.write_next(pending_table(resumed_walk(spark, tables_dir)), root)


# The whole flow ---------------------------------------------------------------------------------

OUT_COLUMNS = ["out_topic", "rec_topic", "rec_partition", "rec_offset", "rec_key", "bookingRequestId",
               "correlationId", "payload", "status", "eventTime"]


def published_rows(w: DataFrame, clock: Column | None = None) -> DataFrame:
    """Booking requests (one per valid request) and confirmations (one per pair) as one frame."""
    reqs = w.filter(F.col("side") == correlate.REQUEST).withColumnRenamed("topic", "rec_topic")
    br = postings.project_booking_request(reqs, extra=["rec_topic"]).select(
        F.lit(BOOKING_REQUEST_TOPIC).alias("out_topic"), "rec_topic", "rec_partition", "rec_offset", "rec_key",
        "bookingRequestId", F.lit(None).cast("string").alias("correlationId"), "payload",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("bigint").alias("eventTime"))
    pairs = correlate.pairs(w).withColumnRenamed("topic", "rec_topic")
    conf = postings.project_posting_confirmation(pairs, clock, extra=["rec_topic"]).select(
        F.lit(CONFIRMATION_TOPIC).alias("out_topic"), "rec_topic", "rec_partition", "rec_offset", "rec_key",
        F.lit(None).cast("string").alias("bookingRequestId"), "correlationId", "payload", "status", "eventTime")
    return br.unionByName(conf).select(*OUT_COLUMNS)


def post_payments_batch(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                        write_store_changelog: bool = False) -> DataFrame:
    """The whole flow as a backfill: dead letters, booking requests, confirmations and orphans written out.

    With ``write_store_changelog`` the run's store changes are also written as a
    store-changelog topic folder, which a later run restores its pending
    requests from. Returns the published rows (booking requests and
    confirmations) as typed rows.
    """
    root = output_root or session.run_folder(spark, "post-payments")
    req_c = inputs.classified_requests(spark, tables_dir)
    resp_c = inputs.classified_responses(spark, tables_dir)
    dead = decode.dead_letters(req_c).unionByName(decode.dead_letters(resp_c)).distinct()
    dead.write.mode("append").parquet(f"{root}/dead-letters")
    typed_resp = decode.typed(resp_c, decode.RESPONSE_FIELDS, ["topic"])
    w = inputs.materialize(correlate.walk(decode.typed(req_c, decode.REQUEST_FIELDS, ["topic"]), typed_resp,
                                          border_every=inputs.border_distance(spark, tables_dir, REQUEST_LOG, RESPONSE_LOG)))
    correlate.orphans(w).write.mode("append").parquet(f"{root}/orphans")
    if write_store_changelog:
        (changelog.encode_change_feed(correlate.changelog(w), CHANGELOG_TOPIC)
         .write.mode("append").parquet(f"{root}/{CHANGELOG_TOPIC}"))
    out = inputs.materialize(published_rows(w))
    for topic, build in ((BOOKING_REQUEST_TOPIC, encode.encode_booking_requests),
                         (CONFIRMATION_TOPIC, encode.encode_posting_confirmations)):
        topics.write_topic(build(out.filter(F.col("out_topic") == topic)).select("key", "value"),
                           f"{root}/{topic}", topic)
    return out


def respond_to_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SUCCESS responses to every booking request, written to a booking.posting.response folder."""
    resp = postings.respond_to_bookings(project_booking_request(spark, tables_dir))
    topics.write_topic(encode.encode_booking_responses(resp).select("key", "value"),
                       f"{session.run_folder(spark, 'stub')}/{RESPONSE_TOPIC}", RESPONSE_TOPIC)
    return resp


def round_trip_through_stub(spark: SparkSession, tables_dir: str, clock: Column | None = None) -> DataFrame:
    """Requests to booking requests, answered by the stand-in service, correlated back to confirmations."""
    reqs = inputs.requests(spark, tables_dir, distinct=False)
    stub = postings.respond_to_bookings(postings.project_booking_request(reqs, extra=["rec_ts"]), extra=["rec_ts"])
    # Each stand-in response carries its request's coordinates and time, and sorts right after it.
    order = ["ord_ts", "rec_partition", "rec_offset", "side"]
    w = correlate.walk(reqs, stub, order=order, response_topic=RESPONSE_TOPIC,  # as many responses as requests
                       border_every=inputs.border_distance(spark, tables_dir, REQUEST_LOG, REQUEST_LOG))
    return postings.project_posting_confirmation(correlate.pairs(w), clock).select(
        "rec_partition", "rec_offset", "rec_key", "correlationId", "payload", "status", "eventTime")


# Audit and reports ------------------------------------------------------------------------------

def tap_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records counted at the four observation points of the flow."""
    return audit.stage_counts(correlate.resolved(inputs.walk(spark, tables_dir)))


def audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per consumed record of both logs and per record the flow published."""
    both = inputs.log(spark, tables_dir, REQUEST_LOG).unionByName(inputs.log(spark, tables_dir, RESPONSE_LOG))
    return audit.consumed(both).unionByName(audit.produced(publish_outputs(spark, tables_dir)))


def audit_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset and records read per input topic and partition."""
    both = (inputs.log(spark, tables_dir, REQUEST_LOG, distinct=False)
            .unionByName(inputs.log(spark, tables_dir, RESPONSE_LOG, distinct=False)))
    return audit.offsets(both)


def audit_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of a store restore per changelog partition."""
    return audit.restore_sizes(inputs.log(spark, tables_dir, STORE_CHANGELOG, distinct=False))


def booking_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose body names another booking id than their record key."""
    return reports.mismatches(decode_booking_responses(spark, tables_dir), "rec_key", "bookingRequestId")


def request_key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose record key is not their paymentUID."""
    return reports.mismatches(decode_posting_requests(spark, tables_dir), "rec_key", "paymentUID")


def correlation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling requests, responses, matches, orphans, overwrites, pending and dead letters."""
    dead_req = inputs.dead_letters(spark, tables_dir, REQUEST_LOG)
    dead_resp = inputs.dead_letters(spark, tables_dir, RESPONSE_LOG)
    return reports.totals(inputs.walk(spark, tables_dir), dead_req, dead_resp)


def response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-time latency from each matched request to its response."""
    return reports.latency(correlate.pairs(inputs.walk(spark, tables_dir)))


def response_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily approximate p50, p90 and p99 latency."""
    return reports.latency_quantiles(correlate.pairs(inputs.walk(spark, tables_dir)))


def confirmation_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confirmation counts by status."""
    return reports.status_by_day(correlate.pairs(inputs.walk(spark, tables_dir)))


def busiest_booking_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten booking ids with the most valid records."""
    return reports.busiest(inputs.keyed_records(spark, tables_dir))


def orphan_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orphan responses split by reason: null key, repeated, early or unknown booking id."""
    return reports.orphan_reasons_by_day(inputs.materialize(inputs.walk(spark, tables_dir)))


def largest_correlation_slices(spark: SparkSession, tables_dir: str, bucket_ms: int | None = None) -> DataFrame:
    """The twenty largest (booking id, time slice) groups of the correlation walk."""
    width = bucket_ms or sequence.DEFAULT_BUCKET_MS
    return reports.largest_slices(inputs.walk(spark, tables_dir), width)


def payment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each payment over all its retries and spellings."""
    return reports.payment_outcomes(inputs.walk(spark, tables_dir))


def pending_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and peak of the pending-request store, hour by hour."""
    return reports.pending_by_hour(inputs.walk(spark, tables_dir))


def choose_request_timeout(spark: SparkSession, tables_dir: str,
                           timeouts_ms: Sequence[int] = REQUEST_TIMEOUTS_MS) -> DataFrame:
    """What each timeout for pending requests would cost in lost confirmations and save in store size."""
    ends = inputs.walk(spark, tables_dir).select("side", "rec_ts", F.struct("next.side", "next.rec_ts").alias("next"))
    return reports.timeout_costs(inputs.materialize(ends), timeouts_ms)


def unreadable_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose response did arrive but could not be decoded, and what became of them."""
    return reports.unreadable_answers(inputs.walk(spark, tables_dir), inputs.classified_responses(spark, tables_dir),
                                      sequence.DEFAULT_BUCKET_MS)
