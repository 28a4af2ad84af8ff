"""Consume-once correlation of booking responses with posting requests.

Rules, per booking id, records in the order (rec_ts, requests before
responses, rec_partition, rec_offset):

* a request becomes the pending one, silently replacing an earlier pending request;
* a response pairs with the pending request, if any, and clears it;
  otherwise it is an orphan (early, repeated, unknown or null-keyed);
* statuses SUCCESS, FAIL and null all match; nothing expires.

After a request the state is that request and after a response it is empty,
so a response matches exactly when the record before it is a request. The
whole walk is therefore one ordered pass (``sequence.link_neighbours``) that gives
each response the record before it and each request the record after it: one
shuffle on (booking id, slice), no join of requests against responses, and no
key held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import codec
from ledgerlink.operators import sequence

REQUEST, RESPONSE = 0, 1
ORDER = ["ord_ts", "side", "rec_partition", "rec_offset"]
# Restored store entries precede every log record.
BEFORE_ALL = -(2 ** 63)

WALK_COLUMNS = ["booking_id", "side", "restored", "topic", "rec_key", "rec_partition", "rec_offset",
                "rec_ts", "ord_ts", "eventTime", "paymentUID", "correlationId", "payload",
                "bookingRequestId", "status"]
PENDING_COLUMNS = ["booking_id", "restored", "rec_partition", "rec_offset", "rec_ts", "eventTime", "paymentUID",
                   "correlationId", "payload"]


def _null(t: str):
    return F.lit(None).cast(t)


def request_rows(requests: DataFrame, topic: str | None = None) -> DataFrame:
    """Typed requests as walk rows, keyed by their booking id (paymentUID + -b)."""
    tcol = F.col("topic") if "topic" in requests.columns else F.lit(topic)
    return requests.select(
        codec.booking_id_of(F.col("paymentUID")).alias("booking_id"), F.lit(REQUEST).alias("side"),
        F.lit(False).alias("restored"), tcol.alias("topic"), "rec_key", "rec_partition", "rec_offset",
        "rec_ts", F.col("rec_ts").alias("ord_ts"), "eventTime", "paymentUID", "correlationId", "payload",
        _null("string").alias("bookingRequestId"), _null("string").alias("status"))


def response_rows(responses: DataFrame, topic: str | None = None) -> DataFrame:
    """Typed responses as walk rows, keyed by their record key.

    Responses without a record key keep a null booking id: they ride through
    the same exchange (spread by time slice, copies collapsed) and can never
    pair, since every request has a booking id.
    """
    tcol = F.col("topic") if "topic" in responses.columns else F.lit(topic)
    return responses.select(
        F.col("rec_key").alias("booking_id"), F.lit(RESPONSE).alias("side"), F.lit(False).alias("restored"),
        tcol.alias("topic"), "rec_key", "rec_partition", "rec_offset", "rec_ts",
        F.col("rec_ts").alias("ord_ts"), _null("bigint").alias("eventTime"), _null("string").alias("paymentUID"),
        _null("string").alias("correlationId"), "payload", "bookingRequestId", "status")


def restored_rows(pending: DataFrame, topic: str) -> DataFrame:
    """Restored store entries (rows of ``changelog.restore_pending``) as requests before every log record.

    A column ``restored`` says which of them an earlier run had restored itself,
    as opposed to those that it took from its logs; without it all count as restored.
    """
    origin = F.col("restored") if "restored" in pending.columns else F.lit(True)
    return pending.select(
        "booking_id", F.lit(REQUEST).alias("side"), origin.alias("restored"), F.lit(topic).alias("topic"),
        F.col("booking_id").alias("rec_key"), "rec_partition", "rec_offset", "rec_ts",
        F.lit(BEFORE_ALL).cast("bigint").alias("ord_ts"), "eventTime", "paymentUID", "correlationId", "payload",
        _null("string").alias("bookingRequestId"), _null("string").alias("status"))


def walk(requests: DataFrame, responses: DataFrame, restored: DataFrame | None = None,
         border_every: int = sequence.BORDER_EVERY, request_topic: str | None = None,
         response_topic: str | None = None, store_topic: str = "store",
         order: list[str] | None = None, drop_copies: bool = True) -> DataFrame:
    """Every keyed record of the correlation: responses with ``prev``, requests with ``next``, in correlation order.

    ``requests`` and ``responses`` are typed records (copies allowed; they
    collapse here). ``restored`` optionally seeds pending entries. Each row
    keeps its own fields; ``prev`` and ``next`` carry side, origin,
    coordinates, time, paymentUID and correlationId of the neighbour.
    ``order`` replaces the correlation order. With ``drop_copies=False``
    identical rows stay separate records. For large logs, choose
    ``border_every`` by ``sequence.border_distance``.
    """
    parts = [request_rows(requests, request_topic), response_rows(responses, response_topic)]
    if restored is not None:
        parts.append(restored_rows(restored, store_topic))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return _linked(u, border_every, order or ORDER, drop_copies)


def _linked(rows: DataFrame, border_every: int, order: list[str], drop_copies: bool) -> DataFrame:
    node = F.struct("side", "restored", "rec_partition", "rec_offset", "rec_ts", "paymentUID", "correlationId")
    return sequence.link_neighbours(rows, "booking_id", order, node, F.col("side") == RESPONSE, border_every, drop_copies)


def replay(w: DataFrame, from_ts: int, left_out: F.Column, store_topic: str = "store") -> DataFrame:
    """The walk once more from ``from_ts`` on, starting with the store of that time, without the records ``left_out``."""
    again = w.filter((F.col("ord_ts") >= from_ts) & ~left_out).select(*WALK_COLUMNS)
    return _linked(again.unionByName(restored_rows(pending_at(w, from_ts), store_topic)),
                   sequence.border_distance(w.count()), ORDER, False)


def _is_pair() -> F.Column:
    return (F.col("side") == RESPONSE) & (F.col("prev.side") == REQUEST) & F.col("booking_id").isNotNull()


def _is_orphan() -> F.Column:
    return (F.col("side") == RESPONSE) & (
        F.col("booking_id").isNull() | F.col("prev").isNull() | (F.col("prev.side") == RESPONSE))


def is_pending() -> F.Column:
    """Whether a record of the walk is a request that is pending after all records."""
    return (F.col("side") == REQUEST) & F.col("next").isNull()


def pairs(w: DataFrame) -> DataFrame:
    """One row per matched (request, response)."""
    return w.filter(_is_pair()).select(
        "booking_id", F.col("prev.rec_partition").alias("req_partition"),
        F.col("prev.rec_offset").alias("req_offset"), F.col("prev.rec_ts").alias("req_ts"),
        F.col("rec_partition").alias("resp_partition"), F.col("rec_offset").alias("resp_offset"),
        F.col("rec_ts").alias("resp_ts"), F.col("prev.paymentUID").alias("paymentUID"),
        F.col("prev.correlationId").alias("correlationId"), "status",
        F.col("prev.restored").alias("restored"), "topic")


def arrived(w: DataFrame) -> DataFrame:
    """The walk without the entries that the store held before."""
    return w.filter(F.col("ord_ts") > BEFORE_ALL)


def unmatched_responses(w: DataFrame) -> DataFrame:
    """Responses that found nothing pending, null-keyed ones included."""
    return w.filter(_is_orphan())


def orphans(w: DataFrame) -> DataFrame:
    """Valid responses in no pair: ``null_key`` without a record key, else ``nothing_pending``."""
    reason = F.when(F.col("booking_id").isNull(), F.lit("null_key")).otherwise(F.lit("nothing_pending"))
    return unmatched_responses(w).select(
        "rec_key", "rec_partition", "rec_offset", "rec_ts", "bookingRequestId", "status", "payload",
        reason.alias("reason"))


def pending(w: DataFrame) -> DataFrame:
    """Per booking id, the request still pending after its last record."""
    return w.filter(is_pending()).select(*PENDING_COLUMNS)


def pending_at(w: DataFrame, ts: int) -> DataFrame:
    """Per booking id, the request pending once all records before ``ts`` are applied."""
    return w.filter((F.col("side") == REQUEST) & (F.col("ord_ts") < ts)
                    & (F.col("next").isNull() | (F.col("next.rec_ts") >= ts))).select(*PENDING_COLUMNS)


def overwritten(w: DataFrame) -> DataFrame:
    """Requests replaced by the next request of their booking id before any response."""
    return w.filter((F.col("side") == REQUEST) & (F.col("next.side") == REQUEST)).select(
        "booking_id", "rec_partition", "rec_offset", "rec_ts", "correlationId",
        F.col("next.rec_partition").alias("by_partition"), F.col("next.rec_offset").alias("by_offset"))


def changelog(w: DataFrame) -> DataFrame:
    """The store's change feed: an upsert per request, a delete per match, numbered per booking id."""
    changes = arrived(w).filter((F.col("side") == REQUEST) | _is_pair())
    up = F.col("side") == REQUEST
    numbered = sequence.position_in_key(changes, "booking_id", "bucket", ORDER, "seq")
    return numbered.select(
        "booking_id", F.when(up, F.lit("upsert")).otherwise(F.lit("delete")).alias("op"), "topic",
        "rec_partition", "rec_offset", "rec_ts", "seq",
        F.when(up, F.col("eventTime")).alias("eventTime"), F.when(up, F.col("paymentUID")).alias("paymentUID"),
        F.when(up, F.col("correlationId")).alias("correlationId"), F.when(up, F.col("payload")).alias("payload"))


def resolved(w: DataFrame) -> DataFrame:
    """Each record of the walk as ``kind``: request, confirmed (a matched response) or orphan."""
    return w.select(F.when(F.col("side") == REQUEST, F.lit("request")).when(_is_pair(), F.lit("confirmed"))
                    .otherwise(F.lit("orphan")).alias("kind"))


def by_key(w: DataFrame) -> DataFrame:
    """Per booking id: requests, responses, confirmed, orphans, overwritten and whether one is pending.

    Null-keyed responses form one row with a null booking id.
    """
    req = F.col("side") == REQUEST
    return w.groupBy("booking_id").agg(
        F.count(F.when(req, 1)).alias("requests"),
        F.count(F.when(F.col("side") == RESPONSE, 1)).alias("responses"),
        F.count(F.when(_is_pair(), 1)).alias("confirmed"),
        F.count(F.when(_is_orphan(), 1)).alias("orphans"),
        F.count(F.when(req & (F.col("next.side") == REQUEST), 1)).alias("overwritten"),
        F.max(F.when(req & F.col("next").isNull(), 1).otherwise(0)).cast("int").alias("pending"))
